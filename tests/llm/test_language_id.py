"""Language identification on held-out texts made up from common words of each language."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import language_id

WORDS = {
    "en": "the of and to in is that was with for are they this have from which would their there about when people water over through",
    "de": "der die und das nicht mit sich auf ist ein eine auch nach werden wenn über für aus sein zwischen können mehr Straße durch noch",
    "nl": "de het een van en niet met zich op is ook naar worden als over voor uit zijn tussen kunnen meer straat door nog wij",
    "es": "el la los que y en un por con no una para es al lo como más pero sus este entre cuando muy sin sobre también",
    "fr": "le la les que et en un pour avec ne une pas est au ce comme plus mais ses cette entre quand très sans sur aussi",
    "fi": "ja on ei että se hän oli ovat mutta myös kun niin kuin jos tai vain voi ollut sitä jotka joka mukaan jälkeen",
}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(k, _text(rng, lang, rng.randint(5, 60)), lang, "clash") for k, lang in enumerate([*WORDS] * 60)]
    rows += [(1000, "12 34", "en", ""), (1001, None, "en", ""), (1002, "the", None, ""), (3, "the of and", "en", "")]
    return language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lang_pred string"))


def test_families_come_first(model):
    assert model.families.names == ["germanic", "romance", "uralic"]
    assert {name: choice.names for name, choice in model.languages.items()} == {"germanic": ["de", "en", "nl"], "romance": ["es", "fr"], "uralic": ["fi"]}
    assert language_id.family("pt-BR") == "romance" and language_id.family("xx") == "xx"


def test_held_out_texts(spark, model):
    rng = random.Random(7)
    langs = [*WORDS] * 50
    docs = spark.createDataFrame([(k, _text(rng, lang, 12), "clash") for k, lang in enumerate(langs)], "doc_id bigint, text string, score string")
    found = language_id.identify(docs, model).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) >= 0.97 * len(langs) and len(found) == len(langs)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, model):
    texts = [None, "", " 12 ?!", "²½", "日本", "the of " * 400_000, "É", "THE PEOPLE AND THE WATER"]
    docs = spark.createDataFrame([(7, text) for text in texts], "doc_id bigint, text string")
    found = [r.lang_pred for r in language_id.identify(docs.coalesce(1), model).collect()]
    assert found[:4] == ["und"] * 4 and "und" not in found[4:] and found[5] == found[7] == "en"


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs)
    assert [tuple(r) for r in language_id.identify(docs, model).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(docs.limit(0), model).count() == 0
    one = language_id.fit(spark.createDataFrame([(1, "text", "en")], docs.schema))
    assert [tuple(r) for r in language_id.identify(docs, one).collect()] == [(1, "en", 1.0)]
