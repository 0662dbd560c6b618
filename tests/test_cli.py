"""End-to-end CLI tests, from CSV files to sorted reports. Books and authors are fictional."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starshelf import schemas
from starshelf.cli import main
from starshelf.functions.scores import Prior, cast_decimals_to_double
from starshelf.jobs import JOBS
from starshelf.reports.dashboard import export_panels
from starshelf.reports.rankings import get_top_books_from_facts
from starshelf.sources.tables import DataFolder
from tests.awkward_data import BOOK_HEADER, make_book_record
from tests.support import (
    make_arrow_table,
    collect_rows,
    collect_sorted,
    write_data_folder,
)

FIELDS = [
    "id",
    "title",
    "authors",
    "original_publication_year",
    "average_rating",
    "ratings_count",
]
BOOKS = {
    901: [1, "Alpha", '"Ana Roe, Bo Lin"', "2008.0", "4.50", 5000],
    902: [2, '"Be\nta"', "Ana Roe", "2008.0", "3.75", 15000],
    1: [3, "Gamma", "Éli Voss", "-720.0", "5.00", 4999],
    904: [4, "NA", "", "", "2.99", ""],
    905: [5, "Delta", "Cy Dow", "1999.0", "", 6000],
}
RATINGS = (
    "1,10,3 1,10,5 2,10,4 1,11,4 2,11,1 3,12,2 1,12,4 99,12,5 1,,9 2,13, 2,14,0 2,10,6"
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    books = [
        make_book_record(book_id, **dict(zip(FIELDS, values)))
        for book_id, values in BOOKS.items()
    ]
    (base_dir / "books.csv").write_text(
        "\n".join([BOOK_HEADER, *books]), encoding="utf-8"
    )
    (base_dir / "ratings.csv").write_text(
        "\n".join(["book_id,user_id,rating", *RATINGS.split()])
    )
    paths = [str(base_dir / name) for name in ("dwh", "books.csv", "ratings.csv")]
    assert main(["--namespace", "example", "build", *paths]) == 0
    return paths[0]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "catalog_bayesian_top",
            ["book_id", "bayesian_score"],
            [(905, None), (1, 4.5), (901, 4.25), (902, 3.813)],
        ),
        (
            "top_authors",
            [],
            [
                ("Ana Roe", 20000, 4.13, 2),
                ("Cy Dow", 6000, None, 1),
                ("Éli Voss", 4999, 5.0, 1),
            ],
        ),
        ("catalog_histogram", [], [(2, 1), (3, 1), (4, 1), (5, 1)]),
        ("top_rated", ["title"], [("Delta",), ("Alpha",), ("Be\nta",)]),
        (
            "most_popular",
            ["ratings_count"],
            [(None,), (15000,), (6000,), (5000,), (4999,)],
        ),
        ("earliest_years", [], [(-720, 5.0, 1), (1999, None, 1), (2008, 4.13, 2)]),
        (
            "most_rated_books",
            ["book_id", "avg_rating"],
            [(901, 4.33), (902, 2.5), (1, 2.0)],
        ),
        ("most_active_users", [], [(12, 3, 3.67), (10, 2, 4.5), (11, 2, 2.5)]),
        ("rating_distribution", [], [(1, 1), (2, 1), (4, 3), (5, 2)]),
        (
            "fact_bayesian_top",
            ["book_id", "bayesian_score"],
            [(901, 4.0), (1, 4.0), (902, 3.999)],
        ),
        (
            "dashboard_top_books",
            ["label", "value_label"],
            [
                ("Alpha — Ana Roe", "3 • 4.33"),
                ("Be\nta — Ana Roe", "2 • 2.50"),
                ("Gamma — Éli Voss", "1 • 2.00"),
            ],
        ),
        ("books_quality_report", [], [(1, 0, 2.99, 5.0, 1)]),
        ("ratings_match_count", [], [(7, 3, 6, 1)]),
    ],
)
def test_warehouse_reports_return_expected_rows(spark, built, job, columns, expected):
    assert collect_rows(JOBS[job](spark, built), *columns) == expected


def test_bayesian_score_uses_rounded_mean(spark, built):
    data = DataFolder(spark, built)
    ranking_df = cast_decimals_to_double(
        get_top_books_from_facts(data.facts, data.books, prior=Prior(weight=1))
    )
    assert collect_rows(ranking_df, "book_id", "bayesian_score") == [
        (901, 4.248),
        (902, 3.0),
        (1, 3.0),
    ]


def test_tables_can_be_queried_with_sql(spark, built):
    assert spark.sql("SELECT count(*) FROM example.fact_rating").first()[0] == 7


def test_run_writes_result_to_output_path(built, tmp_path):
    main(
        [
            "run",
            "ratings_match_count",
            built,
            "--output",
            str(tmp_path / "out"),
            "--format=json",
        ]
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert json.loads(part_file.read_text())["orphan_ratings"] == 1


def test_load_reports_rejected_file_and_exits_nonzero(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text("user_id,book_id,rating\n1,1,4.5\n")
    (tmp_path / "2.csv").write_text("user_id,book_id,rating\n2,2,4.0\n")
    assert main(["load-ratings", str(tmp_path / "dwh"), str(tmp_path / "*.csv")]) == 1
    assert collect_sorted(DataFolder(spark, str(tmp_path / "dwh")).facts) == [(2, 2, 4)]
    assert str(tmp_path / "1.csv") in capsys.readouterr().out


def test_full_load_backfills_source_ids_after_sample_load(spark, built, tmp_path):
    load_args = ["load-books", str(tmp_path), str(Path(built).with_name("books.csv"))]
    data = DataFolder(spark, str(tmp_path))
    assert main([*load_args, "--sample", "2"]) == 0
    assert collect_sorted(data.books, "book_id", "source_book_id") == [
        (901, None),
        (902, None),
    ]
    assert main(load_args) == 0
    assert collect_sorted(data.books, "source_book_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_refresh_loads_typed_raw_tables_into_new_warehouse(spark, tmp_path):
    staging_dir = write_data_folder(
        tmp_path,
        books_raw=[{"id": 1, "book_id": 901, "load_no": 1}],
        ratings_raw=[(7, 1, 5, 1), (7, 1, 2, 2)],
    )
    for command, *inputs in (["create"], ["refresh", staging_dir]):
        assert (
            main(["--namespace", "refreshed", command, str(tmp_path / "dwh"), *inputs])
            == 0
        )
    assert collect_sorted(spark.table("refreshed.fact_rating")) == [(7, 1, 2)]
    assert collect_sorted(
        spark.table("refreshed.books"), "book_id", "source_book_id"
    ) == [(901, 1)]


def test_only_old_versions_are_listed_as_superseded(built, capsys):
    main(["list-superseded", built])
    version_dirs = capsys.readouterr().out.split()
    assert [Path(path).name.partition("-")[0] for path in version_dirs] == [
        "00000000"
    ] * 4


def test_export_overwrites_previous_output(spark, built, tmp_path):
    main(["export", built, str(tmp_path / "export")])
    assert len(list(tmp_path.glob("export/panel=*"))) == 4
    data = DataFolder(spark, built)
    exported_df = export_panels(
        data.facts.filter("false"), data.books, str(tmp_path / "export")
    )
    assert collect_sorted(exported_df, "label", "amount") == [
        ("books", 5),
        ("fact_rating", 0),
    ]
    assert pq.read_table(tmp_path / "export")["label"].to_pylist() == [
        "books",
        "fact_rating",
    ]


def test_empty_flat_export_overwrites_previous_output(built, tmp_path):
    for source_dir, expected_count in (built, 7), (write_data_folder(tmp_path), 0):
        main(["export-ratings", source_dir, str(tmp_path / "flat")])
        assert pq.read_table(tmp_path / "flat").num_rows == expected_count


def test_load_updates_indexes(spark, tmp_path, capsys):
    (tmp_path / "new.csv").write_text("user_id,book_id,rating\n4242,7,4\n4343,8,4\n")
    main(["index", str(tmp_path / "dwh")])
    main(["load-ratings", str(tmp_path / "dwh"), str(tmp_path / "new.csv")])
    assert len(list(tmp_path.glob("dwh/indexes/*/00000001-*"))) == 2
    main(["lookup", str(tmp_path / "dwh"), "book_id", "7", "9"])
    output = capsys.readouterr().out
    assert "4242" in output and "4343" not in output


def test_stream_processes_available_files(built, tmp_path, capsys):
    pq.write_table(
        make_arrow_table([(1, 77, 5, 4242)], schemas.RATING_DELIVERIES),
        tmp_path / "new",
    )
    assert main(["stream", "load_counters", built, str(tmp_path)]) == 0
    assert "4242" in capsys.readouterr().out


def test_list_jobs_prints_all_names_and_descriptions(capsys):
    main(["list-jobs"])
    output = capsys.readouterr().out
    assert all(name in output and job.__doc__ in output for name, job in JOBS.items())
