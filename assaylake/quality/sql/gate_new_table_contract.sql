WITH line_figures AS (
    SELECT 'partner.lineitem', *
    FROM (
        SELECT 'row_count', 'critical', 1, @row_count{>= 1} FROM lineitem
        UNION ALL SELECT 'line_unique', 'critical', 1,
                         @rows_meet{copies = 1} FROM (@copies_of{l_orderkey, l_linenumber} FROM lineitem)
        UNION ALL SELECT 'part_present', 'critical', 1, @rows_meet{l_partkey IS NOT NULL} FROM lineitem
        UNION ALL SELECT 'flag_in_set', 'critical', 1, @rows_meet{l_returnflag IN ('A', 'N', 'R')} FROM lineitem
        UNION ALL SELECT 'discount_range', 'warning', 0.8, @rows_meet{l_discount BETWEEN 0 AND 0.08} FROM lineitem
        UNION ALL SELECT 'price_above_quantity', 'warning', 1, @rows_meet{l_extendedprice > l_quantity} FROM lineitem
        UNION ALL SELECT 'status_pattern', 'warning', 1, @rows_meet{regexp_full_match(l_linestatus, '[A-Z]')}
                  FROM lineitem
        UNION ALL SELECT 'quantity_mean', 'warning', 1, count(l_quantity), NULL, avg(l_quantity) BETWEEN 20 AND 30
                  FROM lineitem
    )
)
SELECT * EXCLUDE (asset) FROM @verdicts{line_figures}
