"""The text pipeline's stages: what each keeps."""

from corpus_pipeline import keep_one_of_each_group


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles, 10 differ (90 of 110 shared: 0.82) and 15 differ (85 of 115 shared: 0.74).
    near = words[:20] + ["x"] + words[21:60] + ["y"] + words[61:]
    far = [f"v{i}" for i in range(104)]
    further = far[:20] + ["x"] + far[21:50] + ["y"] + far[51:80] + ["z"] + far[81:]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate([words, near, far, further])],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()) == [0, 2, 3]
