"""The stages in order, on awkward documents."""

import corpus_pipeline


def test_one_of_many_copies_survives(spark, scratch):
    def lines(name, count=12):
        return [" ".join(f"{name}{chr(97 + i)}{chr(97 + k)}" for k in range(8)) for i in range(count)]

    # Made-up pages of one host, all under one menu line: 15 copies, 40 near copies with a line of their own each, others.
    menu = "home news about contact"
    pages = [[menu, *lines("copy")]] * 15
    for i in range(40):
        near = lines("near", 30)
        near[i % 30] = " ".join(f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(8))
        pages.append([menu, *near])
    pages += [[menu, *lines(f"other{chr(97 + i)}")] for i in range(12)]
    rows = [(i, "\n".join(page), "aa", "host", None) for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 0 in kept and not kept.keys() & set(range(1, 15))
    assert kept.keys() & set(range(15, 55)) and kept.keys() >= set(range(55, 67))
    assert all(menu not in text for text in kept.values())
