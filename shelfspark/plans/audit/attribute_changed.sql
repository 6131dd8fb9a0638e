matched AND new_$1 IS NOT NULL AND new_$1 IS DISTINCT FROM curr_$1
