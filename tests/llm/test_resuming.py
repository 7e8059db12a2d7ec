"""Tests for resuming an interrupted corpus build. The expensive stages are stubbed with two simple filters."""

from pathlib import Path

import pytest

import corpus_pipeline
from supplyops.llm.resuming import write_if_absent
from supplyops.sources.files import Folder
from tests.conditions import SimulatedCrash, killed_at
from tests.llm.corpus import generate_text, table


@pytest.fixture
def started(monkeypatch) -> list[str]:
    """Stub the filter stages and return a list that records each stage's name when it starts."""
    stage_names = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs, data_dir):
            stage_names.append(name)
            return docs.filter(condition)

        return name, stage

    stages = [
        make_filter_stage("first", "doc_id != 1"),
        make_filter_stage("second", "doc_id != 2"),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_names


@pytest.fixture
def add(spark, tmp_path):
    def add_rows(doc_ids, table_name="documents"):
        table(spark, [(n, generate_text(n, 30)) for n in doc_ids]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in/{table_name}.parquet")

    return add_rows


@pytest.fixture
def build(spark, tmp_path, started):
    return lambda: corpus_pipeline.build(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def read_packed_doc_ids(spark, paths: dict[str, str]) -> set[int]:
    return {
        row.doc_id
        for row in spark.read.schema("doc_id long").parquet(paths["packing"]).collect()
    }


def test_resumed_build_reruns_only_incomplete_stage(
    spark, tmp_path, add, build, started
):
    add(range(5))
    with killed_at(Folder, "create_text", lambda _: started[-1] == "second"):
        build()
    paths = build()
    assert build() == paths and started == ["first", "second", "second"]
    expected = corpus_pipeline.run(spark, f"{tmp_path}/in")
    assert sorted(
        spark.read.parquet(paths["packing"]).select(expected.columns).collect()
    ) == sorted(expected.collect())
    assert any(Path(paths["packing"]).glob("length=*"))


@pytest.mark.parametrize(
    "changed, expected", [("documents", {0, 3, 7}), ("labels", {0, 3})]
)
def test_changed_input_triggers_rebuild_and_preserves_previous_output(
    spark, add, build, started, changed, expected
):
    add(range(4))
    previous_paths = build()
    add([7], changed)
    assert (
        read_packed_doc_ids(spark, build()) == expected
        and started == ["first", "second"] * 2
    )
    assert read_packed_doc_ids(spark, previous_paths) == {0, 3}


def test_equivalent_output_path_does_not_trigger_rebuild(
    spark, tmp_path, add, build, started
):
    add(range(4))
    build()
    corpus_pipeline.build(spark, f"{tmp_path}/in", f"file:{tmp_path}/out/")
    assert started == ["first", "second"]


def test_empty_corpus_produces_no_sequences(spark, add, build):
    add([])
    assert read_packed_doc_ids(spark, build()) == set()


def test_partial_output_is_not_reused_or_deleted(spark, tmp_path):
    def crash_during_write(path: str) -> None:
        Path(path).mkdir()
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        write_if_absent(spark, str(tmp_path), "origin", crash_during_write)
    (partial_dir,) = tmp_path.iterdir()
    assert (
        Path(
            write_if_absent(
                spark, str(tmp_path), "origin", spark.range(1).write.parquet
            )
        )
        != partial_dir
        and partial_dir.exists()
    )
