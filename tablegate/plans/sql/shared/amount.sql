try_cast({{number $1}} AS DECIMAL(18, 2))
