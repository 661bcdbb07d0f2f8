"""Load steps that move a batch of rows from one layer to the next. All are safe to retry after a failure."""
