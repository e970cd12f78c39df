"""Ordinary sentences hold no addresses, and signs without letters no language. All texts are made up."""

import pytest

from lakefolio.llm.language import LanguageModel, distinct_words
from lakefolio.llm.personal_data import mask


@pytest.mark.parametrize("text", [
    "we met at noon dot everyone left", "arrive at gate dot please wait", "look at page dot it is there",
    "stop at red dot no exceptions here", "at the dot and beyond"])
def test_sentences_are_left_alone(text):
    assert mask(text) == text


@pytest.mark.parametrize("text", ["jane at firma dot com", "jane at firma dot it", "jane at firma dot nl today", "write jane at firma dot it, please"])
def test_spelled_addresses_are_masked(text):
    assert "<EMAIL>" in mask(text)


def test_number_signs_have_no_language():
    model = LanguageModel((("en", b"the house and the garden"), ("de", b"das haus und der garten")))
    assert [model.predict(t)[0] for t in ("½", "² ½ 7", "", None)] == ["und"] * 4
    assert distinct_words("½ the 2nd") == b"the nd"
