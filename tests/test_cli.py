import json
import shutil
from datetime import date

import pytest

from shelfspark.cli import main
from shelfspark.plans.history.item_master import ItemMaster
from shelfspark.registry import QUERIES
from shelfspark.sources.snapshots import read_snapshots
from shelfspark.statements import render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query


def test_refresh(spark, odd_dir, tmp_path):
    main(["refresh", "--tables", odd_dir, "--output", str(tmp_path)])
    master_df = ItemMaster(spark, str(tmp_path / "item_master")).read()
    assert_same_rows(
        master_df, run_duckdb_query(render_statement("inventory_change_merge"), odd_dir)
    )


def test_queries_can_be_listed_and_saved(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    output_path = str(tmp_path / "result")
    main(["query", "tax_status", "--tables", odd_dir, "--save-to", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        run_duckdb_query(render_statement("tax_status"), odd_dir),
    )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", odd_dir])
