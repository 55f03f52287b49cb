-- Expression: the colour of the status that is shown.
CASE shown WHEN 'clear' THEN 'green' WHEN 'slow' THEN 'orange' WHEN 'congested' THEN 'red'
    WHEN 'unknown' THEN 'grey'
END
