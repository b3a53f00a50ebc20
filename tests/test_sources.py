"""Tests for reading and writing Parquet, CSV, JSON and keyed tables."""

from __future__ import annotations

import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marginloom.sources import files, json_document, scratch
from marginloom.sources.csv_files import read_csv, write_csv
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import list_tables, read_table, write_table
from tests.comparing import assert_same_rows
from tests.tables import day, create_df


class TestParquet:
    def test_write_overwrites_table_with_zstd_compression(self, spark, tmp_path):
        write_table(spark.range(5), str(tmp_path), "numbers")
        assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
        parts = [
            pq.read_metadata(path)
            for path in (tmp_path / "numbers.parquet").glob("*.parquet")
        ]
        assert {
            part.row_group(0).column(0).compression for part in parts if part.num_rows
        } == {"ZSTD"}

    def test_single_file_table_is_not_overwritten(self, spark, tmp_path):
        (tmp_path / "numbers.parquet").write_text("kept")
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(tmp_path), "numbers")
        assert (tmp_path / "numbers.parquet").read_text() == "kept"

    def test_empty_table_preserves_schema(self, spark, tmp_path):
        write_table(
            create_df(spark, "a date, b decimal(12,2)"), str(tmp_path), "nothing"
        )
        assert read_table(spark, str(tmp_path), "nothing").dtypes == [
            ("a", "date"),
            ("b", "decimal(12,2)"),
        ]

    def test_partitioned_table_preserves_column_order(self, spark, tmp_path):
        df = create_df(
            spark, "day date, amount int", ("2024-01-01", 1), ("2024-01-02", 2)
        )
        assert_same_rows(
            write_table(df, str(tmp_path), "sales", partition_by=["day"]), df
        )
        assert (tmp_path / "sales.parquet" / "day=2024-01-02").is_dir()

    def test_tables_are_discovered_by_file_name(self, spark, tmp_path):
        for name in ("b.parquet", "a.parquet", "notes.txt", "_draft.parquet"):
            (tmp_path / name).touch()
        assert list_tables(spark, str(tmp_path)) == ["a", "b"]

    def test_interrupted_write_is_not_read_as_empty_table(self, spark, tmp_path):
        (tmp_path / "fact_orders.parquet" / "_temporary").mkdir(parents=True)
        with pytest.raises(FileNotFoundError):
            read_table(spark, str(tmp_path), "fact_orders")


class TestCsv:
    SCHEMA = "day date, amount decimal(12,2), units int, flag boolean"

    def test_strings_round_trip_and_empty_strings_become_null(self, spark, tmp_path):
        tokens = [
            "",
            ",",
            '"',
            "\\",
            "\n",
            "\r",
            " ",
            "\t",
            "#",
            "\0",
            "\N{BYTE ORDER MARK}",
            "é🐾",
            "null",
        ]
        texts = ["".join(parts) for parts in product(tokens, repeat=3)] + [
            "long " * 300_000
        ]
        df = create_df(
            spark,
            "first string, last string",
            *[(text, text) for text in texts],
            (None, None),
        )
        write_csv(df, str(tmp_path / "text"))
        expected = [(text or None, text or None) for text in [*texts, None]]
        assert_same_rows(read_csv(spark, str(tmp_path / "text"), df.schema), expected)

    def test_typed_values_round_trip(self, spark, tmp_path):
        df = create_df(
            spark, self.SCHEMA, ("0001-01-01", "-9999999999.99", -1, True), (None,) * 4
        )
        write_csv(df, str(tmp_path / "typed"))
        assert_same_rows(read_csv(spark, str(tmp_path / "typed"), df.schema), df)

    def test_reads_crlf_line_endings(self, spark, tmp_path):
        (tmp_path / "rows.csv").write_bytes(b"2024-01-01,1.5,,true\r\n,,2,\r\n")
        df = read_csv(
            spark, str(tmp_path), StructType.fromDDL(self.SCHEMA), line_end="\r\n"
        )
        assert_same_rows(
            df, [(day("2024-01-01"), 1.5, None, True), (None, None, 2, None)]
        )

    # Synthetic rows that are deliberately malformed.
    @pytest.mark.parametrize(
        "line",
        [
            "2024-02-30,,,",
            ",ten,,",
            ',"1,50",,',
            ",1.005,,",
            ",1e2,,",
            ",,1.5,",
            ",,,yes",
            ",1",
        ],
    )
    def test_read_fails_on_malformed_row(self, spark, tmp_path, line):
        (tmp_path / "rows.csv").write_text(f"{line}\n")
        with pytest.raises(Exception, match="Malformed (records|amount)"):
            read_csv(spark, str(tmp_path), StructType.fromDDL(self.SCHEMA)).collect()


class TestJsonDocument:
    def test_arrays_preserve_order_across_partitions(self, spark, tmp_path):
        members = {
            "none": json_document.render_array(spark.range(0), str(tmp_path / "none")),
            "many": json_document.render_array(
                spark.range(0, 9, 1, 24), str(tmp_path / "many")
            ),
        }
        json_document.write_document(spark, str(tmp_path / "out.json"), members)
        assert json.loads((tmp_path / "out.json").read_text()) == {
            "none": [],
            "many": [{"id": number} for number in range(9)],
        }

    def test_writes_compact_json_with_iso_dates_numbers_and_nulls(
        self, spark, tmp_path
    ):
        df = create_df(
            spark,
            "a date, b decimal(12,2), c int, d string",
            ("2024-01-31", "1.50", None, "é\n"),
        )
        path = tmp_path / "new" / "out.json"
        json_document.write_document(
            spark, str(path), {"row": json_document.render_object(df)}
        )
        assert (
            path.read_text("utf-8")
            == '{"row":{"a":"2024-01-31","b":1.50,"c":null,"d":"é\\n"}}'
        )


class TestFiles:
    def test_failed_write_preserves_existing_file_and_removes_temp_file(
        self, spark, tmp_path
    ):
        def yield_chunk_then_fail():
            yield "half"
            raise OSError("disk full")

        path = str(tmp_path / "note.txt")
        files.write_file(spark, path, ["first"])
        files.write_file(spark, path, ["second"])
        with pytest.raises(OSError, match="disk full"):
            files.write_file(spark, path, yield_chunk_then_fail())
        assert files.read_text(spark, path) == "second"
        assert not list(tmp_path.glob("*draft*"))

    def test_file_is_overwritten_when_filesystem_rename_fails(
        self, spark, tmp_path, monkeypatch
    ):
        class FailingRenameFileSystem:
            def __getattr__(self, name):
                return (lambda *_: False) if name == "rename" else getattr(fs, name)

        path = str(tmp_path / "note.txt")
        original_locate = files.locate
        fs, _ = original_locate(spark, path)
        files.write_file(spark, path, ["first"])
        monkeypatch.setattr(
            files,
            "locate",
            lambda *args: (FailingRenameFileSystem(), original_locate(*args)[1]),
        )
        files.write_file(spark, path, ["second"])
        assert files.read_text(spark, path) == "second"

    def test_rejects_output_path_symlinked_to_input(self, spark, tmp_path):
        (tmp_path / "link").symlink_to(tmp_path)
        with pytest.raises(ValueError, match="must differ"):
            files.validate_output_path(spark, str(tmp_path), f"file://{tmp_path}/link/")

    def test_directory_is_not_overwritten_by_file(self, spark, tmp_path):
        with pytest.raises(IsADirectoryError):
            files.write_file(spark, str(tmp_path), ["text"])


class TestScratch:
    def test_checkpoints_are_written_to_configured_directory(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
        checkpointed_df = scratch.checkpoint(spark.range(3))
        assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        assert checkpointed_df.count() == 3

    def test_scratch_folder_is_deleted_on_context_exit(self, spark):
        with scratch.scratch_folder(spark, "trial") as scratch_dir:
            write_table(spark.range(1), scratch_dir, "numbers")
        assert not Path(scratch_dir).exists()
        assert Path(scratch_dir).parent.exists()

    def test_checkpoint_dir_is_optional_only_in_local_mode(self):
        def make_fake_session(master):
            context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
            return SimpleNamespace(conf={}, sparkContext=context)

        assert scratch.get_shared_dir(make_fake_session("local[2]")).startswith(
            "file://"
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_dir(make_fake_session("yarn"))


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_df(spark, "key string, value int", *values)

    def test_upsert_keeps_latest_row_per_key_including_null(self, table, rows):
        table.upsert(rows(("a", 1), ("b", 1), (None, 1)))
        table.upsert(rows(("b", None), (None, 2), ("c", 2)))
        assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 2), (None, 2)])
        assert_same_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])

    def test_keys_can_be_deleted_and_reinserted_across_snapshots(self, table, rows):
        for value in (1, 0, 3, 4, 5, 0):
            table.upsert(
                rows(("a", value), (f"b{value}", value)), delete_if=col("value") == 0
            )
        assert_same_rows(table.read(), [("b1", 1), ("b3", 3), ("b4", 4), ("b5", 5)])
        active_files = table.read().inputFiles() + table.read(before=5).inputFiles()
        assert table.superseded()
        assert not [
            path
            for path in active_files
            for directory in table.superseded()
            if directory in path
        ]

    def test_expires_only_versions_written_by_current_run(self, spark, table, rows):
        KeyedTable(spark, table.path, table.keys).upsert(rows(("earlier run", 0)))
        for value in range(1, 5):
            table.upsert(rows(("a", value)))
        table.expire_own_versions()
        assert table.versions() == [0, 2, 3, 4]
        assert_same_rows(table.read(), [("earlier run", 0), ("a", 4)])

    def test_uncommitted_version_is_ignored_and_overwritten(
        self, table, rows, tmp_path
    ):
        table.upsert(rows(("a", 1)))
        uncommitted_dir = tmp_path / "changes" / "0000000001"
        uncommitted_dir.mkdir()
        (uncommitted_dir / "part-0.parquet").write_text("cut off")
        assert_same_rows(table.read(), [("a", 1)])
        table.upsert(rows(("a", 2)))
        assert_same_rows(table.read(), [("a", 2)])

    def test_only_latest_version_can_be_overwritten(self, table, rows):
        table.upsert(rows(("a", 1)), version=4)
        table.upsert(rows(("b", 1)), version=4)
        assert_same_rows(table.read(), [("b", 1)])
        with pytest.raises(ValueError, match="cannot go back"):
            table.upsert(rows(("a", 1)), version=3)

    def test_read_fails_before_first_upsert(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
