"""Quality: held-out junk and toxic texts are rejected, clean ones kept, odd rows judged."""

import random

from farebox.llm.quality import fit_text_model, judge_documents


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    docs, labels = [], []
    for i in range(400):
        words = [draw.choice(vocabulary) for _ in range(80)]
        good, toxic = i % 4 != 0, i % 5 == 0
        if toxic:  # made-up insult, for the test only
            words[draw.randrange(80)] = "blorfhead"
        text = " ".join(words) if good else " ".join(f"{w.upper()}!!" for w in words[:8] * 10)
        docs.append((i, text, f"site{i % 3}", "en", "clash"))
        labels.append((i, int(good), int(toxic)))
    odd = [(900, None, None, None, None), (901, "", "site0", None, ""), (None, "x " * 50_000, "new", "de", "")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, source string, lang string, kept string")
    model = fit_text_model(frame, spark.createDataFrame(labels[:300] + [(5, None, 1)], "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r.kept for r in judge_documents(frame, model).collect()}
    assert len(found) == 403 and all(kept is not None for kept in found.values())
    right = sum(found[i] == bool(good and not toxic) for i, good, toxic in labels[300:])
    assert right >= 97
    assert judge_documents(frame.limit(0), model).count() == 0


def test_toxic_words_of_a_rare_language(spark):
    draw = random.Random(9)
    docs, labels = [], []
    for i in range(1200):
        lang, toxic = "es" if i % 40 < 5 else "en", int(i % 4 == 1)
        words = [f"{lang}{draw.randrange(3000)}" for _ in range(draw.randrange(30, 300))]
        if toxic:  # made-up insults, for the test only
            words[7] = "blorfhead" if lang == "en" else ["zurpio", "grolfa", "mestuna", "quirpo"][i // 40 % 4]
        if lang == "en" and i % 10 == 4:
            words[0] = "grolfa"
        docs.append((i, " ".join(words), "site", lang))
        labels.append((i, 1, toxic))
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    model = fit_text_model(frame, spark.createDataFrame(labels[:900], "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r.toxic_chance >= 0.5 for r in judge_documents(frame, model).collect()}
    assert [i for i, _, toxic in labels[900:] if found[i] != bool(toxic)] == []
