WITH @archive, @core_marts
SELECT * FROM delivery_performance
