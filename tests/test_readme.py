"""Verify that the README examples run as written."""

from __future__ import annotations

import json
import re
import runpy
from decimal import Decimal
from pathlib import Path

from starwright.control.audit import Procedure
from starwright.control.project import Project
from starwright.operators.actions import ActionCounts
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.setup import attach
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables


def example(language):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    return re.search(rf"```{language}\n(.*?)```", readme, re.DOTALL)[1]


def test_json_example_loads_star_schema(warehouse, tmp_path):
    project = Project(json.loads(example("json")))
    shop = {"code": "a", "name": " Corner ", "zone": 1}
    sale = {"receipt": 1, "shop": "a", "sold": LOAD_TIME, "amount": Decimal(5)}
    attach(
        warehouse,
        write_input_tables(
            tmp_path, dict(zip(project.sources, ([shop], [sale]), strict=True))
        ),
        project.sources,
    )
    for name, load in project.loads.items():
        Procedure(name, load).run(warehouse, "pkg")
    joined_df = warehouse.read(project.tables["fact_sale"]).join(
        warehouse.read(project.tables["dim_shop"]), "shop_key"
    )
    assert collect_sorted_tuples(joined_df, "receipt", "name") == [(1, "Corner")]


def test_python_example_inserts_one_row(spark, tmp_path):
    spark.sql(
        "SELECT 'a' AS code, 'Corner' AS name, 1 AS zone"
    ).createOrReplaceTempView("shops")
    script = tmp_path / "example.py"
    script.write_text(example("python"))
    script_globals = runpy.run_path(
        str(script), {"spark": spark, "root": str(tmp_path / "warehouse")}
    )
    assert script_globals["run"].counts == ActionCounts(inserted=1)
