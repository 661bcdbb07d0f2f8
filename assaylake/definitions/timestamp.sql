-- Text read as a timestamp, or null.
CASE WHEN regexp_full_match(@unpadded{$1}, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
      AND NOT starts_with(@unpadded{$1}, '0000')
     THEN try_cast(@unpadded{$1} AS TIMESTAMP) END
