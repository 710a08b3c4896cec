"""The whole corpus pipeline on a small corpus with odd rows, made up here."""

import corpus_pipeline
from spinrate.llm.tables import Workspace
from texts import prose


def tables(spark, documents, folder, rows):
    # A made-up insult all over them marks toxic texts.
    items = [(1, " ".join(prose(900, 20))), (None, "x"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 0, int(i % 2)) for i in range(600)] + [(None, 0, 1), (7, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    documents(*rows).write.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_what_it_should(spark, documents, scratch):
    item, copied, footer = " ".join(prose(900, 20)), prose(500, 300), "all rights reserved by everyone"
    rows = [(i, " ".join(word + " vexnit" * (i % 2 and at % 10 == 0) for at, word in enumerate(prose(i, 60))) + f"\n{footer}", f"site{i % 20}") for i in range(600)]
    rows += [(1300, " ".join(copied), "a"), (1301, " ".join([*copied[:150], "changed", *copied[151:]]), "b"), (1302, " ".join(copied), "c"), (1303, f"{' '.join(prose(501, 50))} {item}", "a"),
             (1304, None, None), (1305, "", None), (None, " ".join(prose(502, 40)), None), (1306, " ".join(prose(503, 20_000)), "a")]
    tables(spark, documents, scratch, rows)
    space, kept = Workspace(spark, "tests"), {}
    toxic = {i for i in range(600) if i % 2}
    left = documents(*rows)
    for name, stage in corpus_pipeline.STAGES:
        left = space.keep(stage(spark, left, scratch), "stage")
        kept[name] = left.collect()
        if name == "toxicity":
            # A classifier that learns from so few texts may err on a few. The other stages must not.
            found = {row.doc_id for row in kept[name]}
            assert len(found & toxic) <= 15 and len(set(range(600)) - toxic - found) <= 15
            left = documents(*(row for row in rows if row[0] not in toxic))
        if name != "packing":
            assert left.columns == documents().columns
    ids = {name: {row.doc_id for row in found} for name, found in kept.items()}
    cut = {row.doc_id: row.text for row in kept["line dedup"]}
    assert set(cut) == {row[0] for row in rows} - toxic and sum(footer in (text or "") for text in cut.values()) == 1
    assert ids["line dedup"] - ids["near duplicates"] == {1301, 1302}
    assert ids["near duplicates"] - ids["decontamination"] == {1303}
    assert ids["packing"] == ids["decontamination"]


def test_nothing_in_nothing_out(spark, documents, scratch):
    tables(spark, documents, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
