-- Turns the figures of checks into verdicts.
(
    SELECT asset, check_id, severity, evaluated, unexpected,
           coalesce(within_bounds, evaluated - unexpected >= mostly * evaluated, false) AS success
    FROM $1 AS figures(asset, check_id, severity, mostly, evaluated, unexpected, within_bounds)
)
