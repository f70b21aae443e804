import csv

import pytest

from creditroll.cli import main
from creditroll.plans.deliveries import CreditStore
from creditroll.plans.report import report_table
from creditroll.queries import catalogue, rankings
from creditroll.queries.index import all_queries
from creditroll.schema import EXTRACT_SCHEMA, MODEL_EXTRACT_SCHEMA
from creditroll.sources.commits import Table
from creditroll.sources.csv_export import read_csv_export
from tests.support.catalogues import HEADER, credit, make_df
from tests.support.compare import assert_same_rows, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*words, **options):
    main(
        [
            *words,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_list_describes_every_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_table(spark, small_dir, tmp_path):
    run("query", "top_genres_by_count", data=small_dir, out=tmp_path)
    expected = fetch_sql_rows(rankings.TOP_GENRES_BY_COUNT_SQL, small_dir)
    assert_same_rows(Table(spark, tmp_path).latest(), expected)


def test_ingest_output_is_readable_by_downstream_jobs(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        f'{HEADER}\n"A\nB",1999,,,,,,,,,\n"A\nB",1999,,,,,,,,,\n'
    )
    run("--multi-line", "ingest", csv=tmp_path / "raw.csv", out=tmp_path / "ingested")
    run("sample", credits=tmp_path / "ingested", fraction=1, out=tmp_path / "sample")
    exported_df = read_csv_export(spark, tmp_path / "sample", EXTRACT_SCHEMA)
    assert_same_rows(exported_df, [(2, "A\nB", 1999, *[None] * 9)])


def test_report_accepts_raw_csv_and_exports_from_remapped_headers(spark, tmp_path):
    header = "Id," + HEADER.replace("Viewer Rating", "Score")
    (tmp_path / "raw.csv").write_text(f"{header}\n1,A,1999,7.5\n2,B,1999,8.5\n")
    run(
        "--header=rating=Score",
        "sample",
        credits=tmp_path / "raw.csv",
        fraction=1,
        out=tmp_path,
    )
    run("report", credits=tmp_path / "current" / "*.csv", out=tmp_path)
    assert (
        report_table(spark, tmp_path, "rating_summary").latest().first().mean_rating
        == 8
    )

    (tmp_path / "raw.csv").write_text(f"{HEADER}\nA,1999,3")
    run("report", credits=tmp_path / "raw.csv", out=tmp_path)
    assert (
        report_table(spark, tmp_path, "rating_summary").latest().first().mean_rating
        == 3
    )


def test_model_trained_from_csv_scores_batch_and_stream(
    spark, small_dir, tmp_path, capsys
):
    fields = MODEL_EXTRACT_SCHEMA.fields[:0:-1]
    with open(tmp_path / "model.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            [row[f.name] for f in fields]
            for row in fetch_sql_rows("FROM model_credits", small_dir)
        ]
        csv.writer(file).writerows(
            [[field.metadata["header"] for field in fields], *rows]
        )
    credits_path = f"{small_dir}/credits.parquet"
    model_path = tmp_path / "model"

    options = {"model_credits": tmp_path / "model.csv", "tuning": "cv"}
    run("--multi-line", "train", credits=credits_path, out=model_path, **options)
    assert "n_leaves" in capsys.readouterr().out
    run("score", credits=credits_path, model=model_path, out=tmp_path / "scores")
    feed_path = f"{small_dir}/credit_feed.parquet"
    run(
        "stream",
        "rating-scores",
        feed=feed_path,
        model=model_path,
        out=tmp_path / "stream",
    )
    for table in ("scores", "stream/table"):
        predictions = [
            row.prediction for row in Table(spark, tmp_path / table).latest().collect()
        ]
        assert predictions and all(1 <= prediction <= 10 for prediction in predictions)


def test_saved_segment_model_labels_stream(spark, small_dir, tmp_path):
    run("segment", credits=f"{small_dir}/credits.parquet", out=tmp_path)
    feed_path = f"{small_dir}/credit_feed.parquet"
    run(
        "stream",
        "segment-labels",
        feed=feed_path,
        model=tmp_path / "model",
        out=tmp_path / "stream",
    )
    labels = {
        row.cluster_id
        for row in Table(spark, tmp_path / "stream/table").latest().collect()
    }
    assert len(labels) > 1 and labels <= set(range(1, 11))


def test_segment_count_is_configurable(spark, small_dir, tmp_path):
    options = {
        "clusters": 5,
        "starts": 2,
        "seed": 1,
        "first_year": 2000,
        "top_countries": 2,
    }
    run("segment", credits=f"{small_dir}/credits.parquet", out=tmp_path, **options)
    rows = Table(spark, tmp_path / "labelled").latest().collect()
    assert {row.cluster_id for row in rows} == {1, 2, 3, 4, 5}
    assert (
        min(row.release_year for row in rows) >= 2000
        and len({r.country for r in rows}) <= 3
    )


def test_train_split_and_complexity_parameter_are_configurable(tmp_path, capsys):
    lines = [f"T{n},{1900 + n},{n % 9},90,Drama,Y,X,x,C,P,actor" for n in range(100)]
    (tmp_path / "raw.csv").write_text("\n".join([HEADER, *lines]))
    run(
        "train",
        credits=tmp_path / "raw.csv",
        train_share=0.8,
        cp=0.25,
        out=tmp_path / "model",
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|train|80|" in output and "|test|20|" in output and "|1|0.25|" in output


def test_recommend_learning_curve_and_choose_segments_apply_options(spark, tmp_path):
    rows = [credit(n, genre="ABC"[n % 3], release_year=1960 + n) for n in range(20)]
    credits_path = tmp_path / "credits"
    make_df(spark, rows).write.parquet(str(credits_path))

    run(
        "recommend",
        credits=credits_path,
        titles=2,
        first_year=1975,
        out=tmp_path / "similar",
    )
    assert Table(spark, tmp_path / "similar").latest().count() == 5 * 2
    run(
        "learning-curve",
        credits=credits_path,
        train_percents=25,
        cp=0.5,
        out=tmp_path / "curve",
    )
    assert Table(spark, tmp_path / "curve").latest().first()[:5] == (25, 1, 0.5, 5, 15)
    run(
        "choose-segments",
        credits=credits_path,
        clusters=3,
        first_year=1960,
        out=tmp_path / "counts",
    )
    cluster_sizes = (
        Table(spark, tmp_path / "counts/labelled")
        .latest()
        .groupBy("cluster_id")
        .count()
    )
    assert_same_rows(cluster_sizes, [(1, 7), (2, 7), (3, 6)])


def test_reconcile_select_model_and_features_commands(spark, tmp_path, capsys):
    credits_path = tmp_path / "credits"
    make_df(spark, [credit(n, release_year=1990 + n) for n in range(9)]).write.parquet(
        str(credits_path)
    )
    (tmp_path / "raw.csv").write_text("Film\nFilm 1\nFilm 9\nFilm 9")

    run(
        "--header=title=Film",
        "reconcile",
        credits=credits_path,
        csv=tmp_path / "raw.csv",
        out=tmp_path,
    )
    assert "raw.csv|false|0|3|0|0|1|0|2|" in capsys.readouterr().out.replace(" ", "")
    run(
        "select-model",
        credits=credits_path,
        depths=1,
        leaf_sizes=2,
        out=tmp_path / "model",
    )
    assert "|1|2|1|0.0|0.0|0.0|true|" in capsys.readouterr().out.replace(" ", "")
    spark.range(3).selectExpr("id AS y", "id AS x").write.parquet(str(tmp_path / "any"))
    options = {"table": tmp_path / "any", "target": "y"}
    run("features", out=tmp_path / "matrix", **options)
    run("features", like=tmp_path / "matrix", out=tmp_path / "again", **options)
    assert spark.read.parquet(f"{tmp_path}/again/current/rows").count() == 3


def test_features_can_keep_every_level(spark, tmp_path):
    spark.range(3).selectExpr("id AS y", "string(id) AS x").write.parquet(
        str(tmp_path / "any")
    )
    options = [f"--table={tmp_path}/any", "--target=y", f"--out={tmp_path}/matrix"]
    run("features", "--all-levels", *options)
    assert (
        spark.read.parquet(f"{tmp_path}/matrix/current/rows").first().features.size == 3
    )


def test_merge_upserts_film_table(spark, small_dir, tmp_path):
    feed_path = f"{small_dir}/credit_feed.parquet"
    run("merge", credits=f"{small_dir}/credits.parquet", feed=feed_path, out=tmp_path)
    expected = fetch_sql_rows(catalogue.FILM_TABLE_UPSERT_SQL, small_dir)
    assert_same_rows(CreditStore(spark, tmp_path).films(), expected)


def test_invalid_input_exits_with_error_message(small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("segment", credits=f"{small_dir}/model_credits.parquet", out=tmp_path)
    assert "lacks the columns: runtime, contains_genre" in capsys.readouterr().err
