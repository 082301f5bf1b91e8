"""Languages are told apart on held-out texts, and texts without letters are unknown."""

from civicflow.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, sf001).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_odd_texts(spark, corpus):
    texts = ["the cat and the dog", "der Hund und die Katze"] * 30
    langs = ["en", "de"] * 30
    model = language.train(texts, langs)
    rows = {r["doc_id"]: r for r in language.predict_languages(
        corpus([None, "", "123 !?", "die Katze und der Hund", "the dog " * 50_000]), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.predict_languages(docs, language.learn_languages(docs)).first()["lang_pred"] == "und"
    assert language.predict_languages(docs.where("false"), language.learn_languages(docs)).count() == 0


def test_signs_that_only_look_like_letters():
    """Superscripts, fractions and Roman numerals are numbers, so a text of them has no language."""
    model = language.train(["ein kleines haus"] * 10 + ["a little house"] * 10, ["de"] * 10 + ["en"] * 10)
    names, scores = model.predict(["²³ ½ Ⅷ _ 12", "½ haus"])
    assert names == ["und", "de"] and scores[0] == 0
