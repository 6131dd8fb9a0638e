length($1) BETWEEN 8 AND 14 AND list_sum([
    reverse($1)[i]::INT * if(i % 2 = 0, 3, 1) FOR i IN generate_series(1, length($1))
]) % 10 = 0
