"""Test the PII tagger on hand-written sentences that match none of its training templates.

All people, addresses, numbers and credentials here are synthetic.
"""

import re

import pyarrow as pa
import pytest

from tantiem.llm.personal_data import train_tagger
from tantiem.llm.personal_examples import generate_example_table

# Expected spans are annotated as [kind:text].
TEXT_WITH_PII = """\
Yesterday [name:Maria Gonzalez] met [name:Peter Hall] at the station.
The report was written by [name:Sarah Whitcombe] and checked twice.
[name:David Okonkwo] will chair the next meeting.
Please forward the invoice to [name:Laura Brandt] before Friday.
Our neighbour, [name:Thomas Lindqvist], keeps bees.
According to Dr. [name:Imogen Farrow], the results are sound.
Frau [name:Hedwig Sommer] wohnt seit Jahren dort.
Hier, [name:Pierre Marchand] est arrivé en retard.
La carta es para [name:Carmen Ibarra] y su familia.
The prize went to [name:Thandiwe Mokoena] this year.
Ask [name:Haruto Nishimura] whether the parts have come.
Kind regards, [name:Emily Stroud]
He still lives at [address:221B Baker St] with a friend.
Send the parcel to [address:48 Linden Avenue] by Monday.
The flat at [address:7 Harbour Rd] has been sold.
They opened a stall outside [address:1500 Sunset Blvd] last spring.
Elle habite au [address:12 rue Pasteur] depuis un an.
Wir wohnen jetzt in der [address:Gartenstraße 14] im Hinterhaus.
You can reach me on [phone:(415) 555-0172] after six.
Her desk line is [phone:202-555-0188], but she rarely answers.
His social security number is [id_number:987-65-4320] according to the form.
export API_KEY=[secret:9f8e7d6c5b4a39281706f5e4d3c2b1a0]
The header was Bearer [secret:Q7X2M9K4T1V8B5N3Z6R0W4] and it had expired.
Write to [email:ines.varga@example.org] for a copy.
""".splitlines()

TEXT_WITHOUT_PII = """\
Please contact Customer Service if the parcel is late.
For a refund, contact Technical Support or visit the Help Center.
Dear Hiring Manager, I am writing about the vacancy.
The bug came in with commit 3f786850e387550fdab836ed7e6dc881de23001b last week.
The file has the checksum d41d8cd98f00b204e9800998ecf8427e on both machines.
She flew from New York to Los Angeles on a Tuesday.
The United Nations met in General Assembly on 12 March 2019.
Read the Privacy Policy and the Terms Of Use first.
Chapter 12 Results And Discussion begins on page 204.
We sold 1,250,000 units between 2015 and 2018.
Version 3.11.4 fixes a crash in the parser.
The Pacific Ocean covers a third of the planet.
Route 66 Diner serves breakfast until 11:30.
Der Deutsche Bundestag tagt in Berlin.
Machine Learning is taught in Room 101 this term.
The treaty was signed by Great Britain in 1815.
""".splitlines()


def unmarked(sentence: str) -> tuple[str, set[tuple]]:
    text, spans = "", set()
    for prefix, kind, span_text in re.findall(
        r"([^\[]*)(?:\[(\w+):([^\]]*)\])?", sentence
    ):
        text += prefix + span_text
        if kind:
            spans.add((kind, len(text) - len(span_text), len(text)))
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_example_table(spark))


@pytest.fixture(scope="module")
def tagged(tagger):
    """Map each sentence to its predicted and expected spans."""
    texts, expected = zip(*map(unmarked, TEXT_WITH_PII + TEXT_WITHOUT_PII))
    predicted = tagger.spans(pa.array(texts))
    return dict(
        zip(TEXT_WITH_PII + TEXT_WITHOUT_PII, zip(map(set, predicted), expected))
    )


def test_precision_and_recall_are_at_least_80_percent(tagged):
    true_positives = sum(
        len(predicted & expected) for predicted, expected in tagged.values()
    )
    n_predicted, n_expected = (
        sum(map(len, span_sets)) for span_sets in zip(*tagged.values())
    )
    assert true_positives >= 0.8 * n_expected and true_positives >= 0.8 * n_predicted


@pytest.mark.parametrize(
    "part", ["Maria Gonzalez", "221B Baker", "Customer Service", "commit 3f"]
)
def test_given_names_and_cue_words_disambiguate_identical_word_shapes(tagged, part):
    [(predicted, expected)] = [
        spans for sentence, spans in tagged.items() if part in sentence
    ]
    assert predicted == expected


def test_repeated_word_is_not_tagged_as_name_or_address(tagger):
    texts = [
        f"{word} " * repeats
        for word in ("At", "De", "As", "By", "Los")
        for repeats in (20, 300)
    ]
    assert not any(tagger.spans(pa.array(texts)))
