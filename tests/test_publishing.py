"""Publications that stop half-way, and rows that must not vanish."""

from __future__ import annotations

import pytest
from fiscal_lake.operators import marts
from fiscal_lake.plans import silver
from fiscal_lake.plans.marts import gold
from fiscal_lake.sinks.versioned import PublishedTable
from fiscal_lake.sources.paged_api import catalogue_entries


def test_a_stop_within_the_pointer_leaves_the_earlier_version(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.publish(spark.range(3), "one")

    def stop(version, path):
        (tmp_path / "table" / "_pointers" / path.rsplit("/", 1)[1]).mkdir()
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(table, "_write_pointer", stop)
        with pytest.raises(OSError, match="stopped"):
            table.publish(spark.range(5), "two")
    assert table.read().count() == 3
    table.publish(spark.range(7), "three")
    assert table.read().count() == 7


def test_a_new_silver_build_replaces_the_current_one(spark, sf_dir):
    built = silver.bronze_to_silver(spark, sf_dir).count()
    assert silver.current_silver(spark, sf_dir).count() == built
    first = silver.current_silver(spark, sf_dir).inputFiles()
    silver.write_silver_parquet(spark, sf_dir)
    assert not set(first) & set(silver.current_silver(spark, sf_dir).inputFiles())


@pytest.mark.parametrize("body", ['[{"codigo":"1","descricao":"A"}, 5]', '{"codigo":"1"}', "<html>", '[null]'])
def test_a_malformed_catalogue_page_fails(spark, body):
    with pytest.raises(Exception, match="malformed catalogue page"):
        spark.createDataFrame([(body,)], "body string").select(catalogue_entries("body")).collect()


def test_a_repeated_variant_fails_without_staging_rows(spark, tmp_path):
    spark.createDataFrame([("A", "X"), ("A", "Y")], "nome_variante string, nome_padrao string").write.parquet(str(tmp_path / "alias_seed.parquet"))
    columns = "ano int, orgao string, codigo_orgao string, orgao_superior string, codigo_orgao_superior string, empenhado decimal(18,2), liquidado decimal(18,2), pago decimal(18,2)"
    with pytest.raises(marts.AliasSeedError):
        gold(spark, str(tmp_path), silver=spark.createDataFrame([], columns))
