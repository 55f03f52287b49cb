-- Expression: the status of the speed in the column mean.
CASE WHEN isnan(mean) THEN NULL WHEN mean > 45 THEN 'clear' WHEN mean > 20 THEN 'slow'
    WHEN mean <= 20 THEN 'congested' END
