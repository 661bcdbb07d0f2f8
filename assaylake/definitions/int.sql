-- Text read as a 32-bit integer, or null.
CASE WHEN regexp_full_match(@unpadded{$1}, '[+-]?\d+') THEN try_cast(@unpadded{$1} AS INTEGER) END
