-- Expression: the nearest 32-bit float to the column speed, which is infinite for a huge one.
coalesce(try_cast(speed AS FLOAT), (speed * 'Infinity'::DOUBLE)::FLOAT)
