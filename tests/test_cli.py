import pytest

from rankflow import cli
from rankflow.jobs.ingest import ACCEPTED_ORDERS
from rankflow.jobs.restatement import NET_SALES_RANK
from rankflow.streaming.landing import DISTINCT_ACTIONS
from tests.support.compare import assert_same_rows
from tests.support.deliveries import CSV_COLUMNS, csv_line, write_delivery, json_line
from tests.support.tables import (
    DAY,
    make_action,
    order,
    make_minimal_tables,
    write_sources,
    write_table,
)

STREAMING_TABLES = ["app_actions", "trade_orders", "preference_grades"]


@pytest.fixture
def run(spark, warehouse):
    def run_command(*arguments):
        argv = ["--database", warehouse.database, *map(str, arguments)]
        cli.run(spark, cli.parse_options(argv))

    return run_command


def test_daily_run_and_report_commands(spark, run, tmp_path, capsys):
    run(
        "--source-folder",
        write_sources(tmp_path, **make_minimal_tables(DAY)),
        "run",
        DAY,
    )
    assert "collection" in capsys.readouterr().out
    run("report", DAY, DAY + 1, "Show", "--output", tmp_path / "report")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), [(DAY, 1.0, 0.0, 1.0)]
    )


def test_streaming_command_exits_after_processing_available_data(
    run, warehouse, tmp_path
):
    write_table(tmp_path / "first.parquet", "app_actions", [make_action()] * 2)
    run("live-actions", tmp_path)
    assert warehouse.read(DISTINCT_ACTIONS).count() == 1


def test_every_command_runs_on_minimal_dataset(spark, run, warehouse, tmp_path):
    tables = make_minimal_tables(DAY)
    source_folder = write_sources(tmp_path / "sources", **tables)
    actions_dir, orders_dir, grades_dir = stream_dirs = [
        tmp_path / name for name in STREAMING_TABLES
    ]
    for stream_dir in stream_dirs:
        write_table(
            stream_dir / "part.parquet", stream_dir.name, tables[stream_dir.name]
        )
    write_delivery(
        tmp_path / "lines" / f"load_date={DAY}", map(json_line, tables["app_actions"])
    )
    csv_lines = [",".join(CSV_COLUMNS), csv_line(order("two\r\nlines"))]
    write_delivery(tmp_path / "extracts" / f"imp_date={DAY}", csv_lines, "\r\n")
    query = "SELECT spu FROM IDENTIFIER(:table) WHERE rank_num = :place"
    sql_options = [
        "--parameters",
        '{"place": 1}',
        "--columns",
        "best",
        "--output",
        tmp_path / "best",
    ]
    args_by_command = {
        **dict.fromkeys(
            ["run", "position", "sales", "preference", "collection"], [DAY]
        ),
        **dict.fromkeys(
            ["recommend", "backfill", "net-sales", "merge-orders", "merge-goods"], [DAY]
        ),
        **dict.fromkeys(["refresh", "catch-up", "restate-mapping"], []),
        **dict.fromkeys(["compact-actions", "title-history"], []),
        **dict.fromkeys(
            ["live-position", "live-actions", "live-trending"], [actions_dir]
        ),
        **dict.fromkeys(["live-clicks", "live-slots"], [actions_dir]),
        "live-sales": [orders_dir],
        "live-distances": [actions_dir, orders_dir, grades_dir],
        "report": [DAY, DAY, "Show"],
        "sql": ["sales_rank", query, *sql_options],
        "publish": [DAY, tmp_path / "published"],
        "ingest-actions": [tmp_path / "lines"],
        "ingest-orders": [tmp_path / "extracts", "--line-end", "crlf"],
    }
    assert args_by_command.keys() == cli.COMMANDS.keys()
    for command, command_args in args_by_command.items():
        run("--source-folder", source_folder, command, *command_args)

    assert spark.read.parquet(str(tmp_path / "best")).first().best == "lamp"
    assert warehouse.read(ACCEPTED_ORDERS).first().product_title == "two\r\nlines"
    assert warehouse.read(NET_SALES_RANK).count() == 2


def test_runs_predefined_query_by_name(run, tmp_path, capsys):
    run(
        "--source-folder",
        write_sources(tmp_path, **make_minimal_tables(DAY)),
        "query",
        "ranks.units_sold",
    )
    assert "lamp" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "20211131"],
        ["sales", "20211102..20211101"],
        ["query", "ranks.units_sold"],
        *(
            ["--source-folder", "x", "query", name]
            for name in ("no.such", "ranks.merged_lists")
        ),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_options(arguments)


@pytest.mark.parametrize("command", [[], *([name] for name in cli.COMMANDS)], ids=str)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_options([*command, "--help"])
    assert "usage: rankflow" in capsys.readouterr().out
