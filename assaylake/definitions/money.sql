-- Text read as an amount with two decimals, or null.
CASE WHEN regexp_full_match(@unpadded{$1}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN try_cast(@unpadded{$1} AS DECIMAL(10, 2)) END
