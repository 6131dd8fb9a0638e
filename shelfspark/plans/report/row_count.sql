SELECT count(*) AS n_rows FROM {item_extract}
