"""Reading delivered files. All file contents here, the damaged ones included, are made up for the tests."""

import csv
import io
import json
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.layers import bronze
from stallbook.layers.bulk import bulk_load
from stallbook.plans import loading, streams
from stallbook.sources.csv_records import NULL_MARKERS, split_records, parse_text_rows
from stallbook.sources.exports import read_export
from stallbook.sources.landing import read_files
from stallbook.sources.schemas import SOURCE_SCHEMAS
from stallbook.sources.warehouse import Warehouse
from tests.support import shops
from tests.support.compare import assert_same_rows, query
from tests.support.rows import (
    to_csv_text,
    create_df,
    header,
    landing_files,
    write_export,
)
from tests.support.settings import changed_settings

SELLERS = header("sellers")
ITEMS = header("order_items")

FIELDS = st.one_of(
    st.text(
        alphabet="a ,\"'\\\r\n\t#;é😀\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}",
        max_size=8,
    ),
    st.sampled_from(NULL_MARKERS),
)


def split_csv_contents(spark, source: str, *contents: str):
    files = [
        (file_id, source, content) for file_id, content in enumerate(contents, start=1)
    ]
    return split_records(
        create_df(spark, "file_id bigint, source_table string, content string", files)
    )


def loaded(spark, source: str, *contents: str):
    return bronze.cast_records(
        split_csv_contents(spark, source, *contents), source
    ).drop("file_id")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELDS, FIELDS, FIELDS, FIELDS), min_size=40, max_size=60))
def test_arbitrary_text_round_trips_through_csv(spark, rows):
    records = [dict(zip(SOURCE_SCHEMAS["sellers"].names, row)) for row in rows]
    files = [
        to_csv_text("sellers", records),
        to_csv_text("sellers", records).removesuffix("\r\n"),
        to_csv_text("sellers", records, quoting=csv.QUOTE_ALL, lineterminator="\n"),
    ]
    expected = [
        tuple(None if field in NULL_MARKERS else field for field in row) for row in rows
    ]
    assert_same_rows(loaded(spark, "sellers", *files), expected * len(files))


@pytest.mark.parametrize("source", SOURCE_SCHEMAS)
def test_parser_matches_csv_module_on_sample_files(spark, large_shop, source):
    columns = SOURCE_SCHEMAS[source].names
    expected = []
    files = query(
        large_shop,
        f"SELECT file_id, content FROM landing_files WHERE source_table = '{source}'",
    )
    for file_id, content in files.rows:
        reader = csv.reader(io.StringIO(content, newline=""))
        if [name.lower() for name in next(reader, [])] == columns:
            padded = [
                row + [""] * (len(columns) - len(row))
                for row in reader
                if 0 < len(row) <= len(columns)
            ]
            expected += [
                (file_id, *[None if field in NULL_MARKERS else field for field in row])
                for row in padded
            ]
    assert_same_rows(
        parse_text_rows(split_records(read_files(spark, large_shop)), source), expected
    )


def test_long_field_is_not_truncated(spark):
    city = 'line, "quoted"\r\n' * 100_000
    content = to_csv_text("sellers", [{"seller_id": "s", "seller_city": city}])
    assert loaded(spark, "sellers", content).collect() == [("s", None, city, None)]


def test_null_markers_require_exact_match(spark):
    assert loaded(spark, "sellers", f'{SELLERS}\nna,NA ,"NA",#N/A N/A').collect() == [
        ("na", "NA ", None, None)
    ]


def test_unescaped_quote_does_not_merge_records(spark):
    df = loaded(spark, "sellers", f'{SELLERS}\na,1,5" wide,X\nb,2,7" wide,Y\n')
    assert_same_rows(df, [("a", "1", '5" wide', "X"), ("b", "2", '7" wide', "Y")])


def test_header_must_match_schema_columns(spark):
    quoted_header = ",".join(f'"{name.title()}"' for name in SELLERS.split(","))
    accepted = [SELLERS, SELLERS.upper() + "\r\n", quoted_header + "\n\n"]
    rejected = [
        "",
        "\n" + SELLERS,
        SELLERS + ",extra",
        SELLERS + " ",
        SELLERS.replace(",", ";"),
        ITEMS,
    ]
    log = sorted(
        bronze.file_log(
            split_csv_contents(spark, "sellers", *accepted, *rejected)
        ).collect()
    )
    assert [file.accepted for file in log] == [True] * len(accepted) + [False] * len(
        rejected
    )
    assert {(file.rows_loaded, file.rows_rejected) for file in log} == {(0, 0)}


def test_invalid_numbers_become_null_and_are_counted(spark):
    lines = [
        "a,+01,,,,-.5,3.",
        'b,1.0,,,,"12,50",R$ 4',
        f"c,{2**63},,,,Infinity,1d",
        "d,NA,,,,1e999",
    ]
    df = bronze.cast_records_with_error_counts(
        split_csv_contents(spark, "order_items", "\n".join([ITEMS, *lines])),
        "order_items",
    )
    assert_same_rows(
        df.select("order_id", "order_item_id", "price", "freight_value", "bad_numbers"),
        [
            ("a", 1, -0.5, 3.0, 0),
            ("b", None, None, None, 3),
            ("c", None, None, None, 3),
            ("d", None, None, None, 1),
        ],
    )


def test_quarantine_keeps_raw_text_and_rejection_reason(spark, tmp_path):
    files = landing_files(
        ("sellers", f"{SELLERS}\nshort\na,b,c,d,\n"),
        ("sellers", "id;zip\n1;2\n"),
        ("other", "x"),
    )
    assert_same_rows(
        loading.bronze_quarantine(spark, write_export(tmp_path, files)),
        [
            (1, "sellers", 2, "too_many_fields", "a,b,c,d,"),
            (2, "sellers", 0, "wrong_header", "id;zip\n1;2\n"),
        ],
    )


def test_source_table_is_inferred_from_directory_or_file_name(spark, tmp_path):
    source_by_path = {
        "2025/sellers/orders.csv": "sellers",
        "shop_order_items_2025.csv": "order_items",
        "shop_orders.csv": "orders",
        "product_category_name_translation.csv": "category_translation",
        "geolocation.csv": None,
    }
    for path in source_by_path:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path, encoding="utf-8-sig")
    assert (
        dict(
            read_files(spark, str(tmp_path)).select("content", "source_table").collect()
        )
        == source_by_path
    )


def test_empty_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path))


def write_dump(dump_dir: Path) -> None:
    """Write the small dataset as CSV files with reversed column order, uppercase headers and one extra column."""
    dump_dir.mkdir()
    for source, schema in SOURCE_SCHEMAS.items():
        with (dump_dir / f"dump {source}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(
                file, [*schema.names, "remark"][::-1], restval="N/A"
            )
            writer.writerow({name: name.upper() for name in writer.fieldnames})
            writer.writerows(
                row | {"remark": "kept"} for row in shops.small()[f"raw_{source}"]
            )


def test_bulk_load_maps_columns_by_name_and_stream_skips_loaded_files(
    spark, small_shop, tmp_path
):
    write_dump(tmp_path / "dump")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    counts_df = bulk_load(spark, str(tmp_path / "dump"), warehouse.root)
    assert_same_rows(
        counts_df,
        [(source, len(shops.small()[f"raw_{source}"])) for source in SOURCE_SCHEMAS],
    )

    log_df = streams.stream_bronze_load(spark, str(tmp_path / "dump"), warehouse.root)
    assert [file.accepted for file in log_df.collect()] == [True] * len(SOURCE_SCHEMAS)
    for source in SOURCE_SCHEMAS:
        expected = [
            (*row, "kept")
            for row in read_export(spark, small_shop, f"raw_{source}").collect()
        ]
        assert_same_rows(warehouse.read(f"bronze.{source}"), expected)


def test_bulk_load_commits_no_tables_on_malformed_input(spark, tmp_path):
    write_dump(tmp_path / "dump")
    with (tmp_path / "dump" / "dump sellers.csv").open("a") as file:
        file.write("a,b,c,d,e,f\n")
    with pytest.raises(Exception, match="MALFORMED"):
        bulk_load(spark, str(tmp_path / "dump"), str(tmp_path / "warehouse"))
    assert Warehouse(spark, str(tmp_path / "warehouse")).tables().names() == []


def test_preview_returns_subset_of_source_rows(spark, odd_shop):
    def to_multiset(rows) -> Counter:
        return Counter(
            frozenset((name, value) for name, value in row.items() if value is not None)
            for row in rows
        )

    preview = loading.bronze_preview(spark, odd_shop).collect()
    shop = shops.odd()
    for source in SOURCE_SCHEMAS:
        source_rows, preview_rows = shop[f"raw_{source}"], [
            row for row in preview if row.table_name == f"raw_{source}"
        ]
        assert sorted(row.row_no for row in preview_rows) == list(
            range(1, min(len(source_rows), 10) + 1)
        )
        assert to_multiset(
            json.loads(row.row_json) for row in preview_rows
        ) <= to_multiset(source_rows)


def test_preview_scans_few_files_even_when_first_partitions_are_empty(spark, tmp_path):
    spark.range(6_000, numPartitions=60).write.parquet(str(tmp_path / "table"))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        filtered_df = spark.read.parquet(str(tmp_path / "table")).where(
            "spark_partition_id() >= 2"
        )
        assert filtered_df.rdd.getNumPartitions() == 60
        spark.sparkContext.setJobGroup("preview", "")
        preview_df = bronze.preview({"table": filtered_df})
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    tracker = spark.sparkContext.statusTracker()
    assert preview_df.count() == 10
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("preview")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 8


def test_schema_evolution_keeps_reordered_and_extra_columns(spark, tmp_path):
    declared_header = header("category_translation")
    files = [
        f"{declared_header}\ncasa,home\n",
        'Rank,"Note, v1.0",PRODUCT_CATEGORY_NAME_ENGLISH,product_category_name,share\r\n'
        '1,"a ""b""\nc",toys,jogos,2\r\n\r\n2,NA,books\r\n3,x,y,z,1,too many',
        f"{declared_header},unused",
        f"{declared_header},twice,TWICE\na,b,c,d",
        f"{declared_header},\na,b,c",
        "product_category_name,lost\na,b",
        "",
    ]
    data_dir = write_export(
        tmp_path / "export",
        landing_files(*[("category_translation", text) for text in files]),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    columns_df = loading.bronze_evolving_load(spark, data_dir, warehouse.root)
    assert columns_df.count() == sum(map(len, SOURCE_SCHEMAS.values())) + 4
    assert_same_rows(
        columns_df.where("NOT is_declared").drop("source_table", "is_declared"),
        [
            ("NOTE, V1.0", "VARCHAR", 3, 1, 1),
            ("RANK", "NUMBER", 3, 2, 2),
            ("SHARE", "FLOAT", 3, 1, 1),
            ("UNUSED", "FLOAT", 3, 0, 0),
        ],
    )
    assert_same_rows(
        warehouse.read("bronze.category_translation").drop("unused"),
        [
            ("casa", "home", None, None, None),
            ("jogos", "toys", 'a "b"\nc', 1, 2.0),
            (None, "books", None, 2, None),
        ],
    )
    assert_same_rows(
        warehouse.read(bronze.QUARANTINE).select("file_id", "reason"),
        [
            (2, "too_many_fields"),
            *[(file_id, "wrong_header") for file_id in (4, 5, 6, 7)],
        ],
    )


def test_strict_and_evolving_loads_match_for_declared_schema(
    spark, sample_shop, tmp_path
):
    strict, evolving = (
        Warehouse(spark, str(tmp_path / name)) for name in ("strict", "evolving")
    )
    loading.bronze_load(spark, sample_shop, strict.root)
    loading.bronze_evolving_load(spark, sample_shop, evolving.root)
    for name in bronze.SCHEMAS:
        assert_same_rows(evolving.read(name), strict.read(name))
