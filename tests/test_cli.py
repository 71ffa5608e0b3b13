"""Test the CLI end to end, from raw extracts to reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from storelens.cli import main
from storelens.queries import snapshot
from storelens.queries.listing import all_queries
from storelens.schema import EXTRACT_SCHEMAS
from storelens.sources.csv import read_csv, export_tables
from storelens.sources.tables import cast_to_schema
from tests.support import TILL_HEADER, list_parquet_files

JOB_ARGS = {
    "audit": "--star {star}",
    "load-star": "--csv {root}/star",
    "review": "--csv {root}/star",
    "report-kpis": "--star {gold}",
    "report-shrinkage": "--star {gold}",
    "report-managers": "--star {gold}",
    "merge": "--star {star} --bronze {bronze} --batch monday",
    "hold-sales": "--star {star} --bronze {bronze} --batch monday",
    "refresh-weeks": "--star {star} --bronze {bronze} --batch monday",
    "follow-lines": "--feed {sales}",
    "follow-sales": "--feed {sales}",
    "follow-silences": "--feed {sales}",
    "follow-quality": "--feed {sales} --bronze {bronze}",
    "follow-labour": "--feed {sales} --payroll {bronze}/fact_labour",
    "follow-shrinkage": "--feed {gold}/fact_shrinkage --star {gold}",
}


def run(command_line, *more):
    return main([*command_line.split(), *more])


@pytest.fixture(scope="module")
def root(spark, awkward, tmp_path_factory):
    """Load a warehouse from extracts through the CLI and export a star schema as CSV."""
    root = tmp_path_factory.mktemp("commands")
    feeds = snapshot.bronze(spark, awkward)
    csv_dir = root / "extracts"
    export_tables(
        {n: cast_to_schema(feeds[n], EXTRACT_SCHEMAS[n]) for n in snapshot.FEEDS},
        str(csv_dir),
    )
    period = "--start 2024-01-01 --end 2025-06-30"
    assert (
        run(
            f"build-calendar {period} --layout bronze --save-csv {csv_dir}/dim_date.csv"
        )
        == 0
    )
    assert run(f"load-bronze --csv {csv_dir} --warehouse {root}") == 0
    assert run(f"promote --warehouse {root} --as-of 2025-05-31") == 0
    assert run(f"export-star --star {awkward} --csv {root}/star") == 0
    return root


@pytest.fixture(scope="module")
def statuses(root, awkward):
    """Return a future holding the exit code of each job in ``JOB_ARGS``.

    The jobs share no output, so they run concurrently.
    """
    paths = {
        "star": awkward,
        "gold": root / "gold",
        "bronze": root / "bronze",
        "root": root,
    }
    paths["sales"] = root / "bronze/fact_transactions"
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(
                run, f"{name} {options.format(**paths)} --output {root}/{name}"
            )
            for name, options in JOB_ARGS.items()
        }


@pytest.mark.parametrize("name", JOB_ARGS)
def test_job_writes_output(root, statuses, name):
    assert statuses[name].result() == (
        name == "audit"
    )  # The edge-case snapshot fails the audit
    assert list_parquet_files(root / name)


def test_exported_star_is_plain_text(root):
    parts = list(root.glob("star/dim_store.csv/part-*"))
    assert parts and all(part.read_bytes().startswith(b"store_id,") for part in parts)


def test_extracts_to_gold_end_to_end(spark, root):
    query = "SELECT count(*) AS lines, count(DISTINCT transaction_id) FROM fact_transactions"
    assert run(f"sql --star {root}/gold --save-csv {root}/answer --text", query) == 0
    row_count, distinct_id_count = read_csv(spark, f"{root}/answer").first()
    assert row_count == distinct_id_count > 0
    assert (
        run(f"query --name sales_rollup --data {root}/gold --save-csv {root}/rollup")
        == 0
    )
    monthly_totals = (
        read_csv(spark, f"{root}/rollup").filter("level = 'CHAIN'").collect()
    )
    assert sum(row.transactions for row in monthly_totals) == distinct_id_count


def test_rejected_publish_exits_with_error(awkward, tmp_path):
    assert run(f"publish --star {awkward} --warehouse {tmp_path}") == 1
    assert not (tmp_path / "gold").exists()


def test_publish_rejects_same_source_and_target(root):
    with pytest.raises(ValueError, match="onto itself"):
        run(f"publish --star file://{root}/silver/../gold/ --warehouse {root}")


def test_loads_raw_till_files(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    # The malformed last line is synthetic test data.
    text = f"{TILL_HEADER}\nT1,1,2,2025-05-01,9,3,1.5,4.5,SALE\nx\n"
    (tmp_path / "in/monday.csv").write_text(text)
    assert run(f"load-tills --files {tmp_path}/in --warehouse {tmp_path}") == 0
    assert "|monday.csv|1|1|4.50|" in capsys.readouterr().out.replace(" ", "")


def test_runs_query_by_name(awkward, capsys):
    assert run(f"query --name top_products --data {awkward} --show 3") == 0
    assert "only showing top 3 rows" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query --name nothing --data {awkward}")


def test_query_uses_as_of_option_or_current_date(spark, awkward, tmp_path):
    def count_future_dated(options=""):
        command = (
            f"query --name dq_impossible_values --data {awkward} --save-csv {tmp_path}"
        )
        assert run(f"{command} {options}") == 0
        return dict(read_csv(spark, str(tmp_path)).collect())["future_dated"]

    assert count_future_dated("--as-of 2024-02-01") > count_future_dated(
        "--as-of 2025-05-31"
    )
    assert count_future_dated() == 0


def test_lists_silent_stores_as_of_given_time(root, statuses, capsys):
    statuses["follow-silences"].result()
    assert (
        run(f"silent-stores --output {root}/follow-silences --now 2030-01-01 --show 1")
        == 0
    )
    assert "only showing top 1 row" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
