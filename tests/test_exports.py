"""Store exports read as whole files, and their ingestion as they land."""

from __future__ import annotations

from armazem.sources.store_csv import file_lines, read_store_csv, read_store_files

# Made-up exports: other separators, column orders and line ends, a blank line, a header alone.
FILES = [
    ("a.csv", "Vendas_ID;Cliente-ID\n1;7\n\n2;\"x;y\"\n"),
    ("b.csv", "cliente id,VENDAS ID\r\n8,3\r\n9,4\r\n"),
    ("c.csv", "vendas_id;data"),
]


def test_whole_files_give_the_rows_of_their_lines(spark, capsys):
    files = spark.createDataFrame(FILES, "ficheiro string, value string")
    got = read_store_files(files)
    assert sorted(map(str, got.collect())) == sorted(map(str, read_store_csv(file_lines(files)).collect()))
    assert [(r["linha"], r["vendas_id"], r["cliente_id"]) for r in got.where("ficheiro = 'b.csv'").orderBy("linha").collect()] == [
        (2, "3", "8"), (3, "4", "9")
    ]
    # Lines meet their header where they are read: only the headers are moved.
    got.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_of_a_file_that_came_twice_count_once(spark):
    files = spark.createDataFrame(FILES + FILES[:1], "ficheiro string, value string")
    assert read_store_files(files).count() == read_store_files(files.distinct()).count() == 5
