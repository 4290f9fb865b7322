"""Tests for person name detection. All people are fictional, generated by randomly pairing common names."""

import random

import pytest

from foldspar.llm.entities import GIVEN_NAMES, find_mentions
from foldspar.llm.names import NameModel, default_model

# Held-out data: these words are not in any built-in list, and the model is not trained on these templates.
GIVEN = """
    Aaron Abigail Aditi Albert Alicia Angela Anthony Bernadette Bogdan Brenda Caroline Cecilia Chiara Daisuke Deborah
    Dominic Eduardo Eleanor Emmanuel Farid Federico Fiona Gerald Gustavo Hamid Heather Igor Jacqueline Jessica Jasmine
    Kaito Kamala Kenneth Leticia Luca Magdalena Malcolm Mariam Michelle Nikhil Nils Paola Priya Ramon Renata Ronald
    Sabine Salma Sipho Theodore Tobias Ursula Vanessa Vincent Walter Yolanda Zoltan
    """.split()
FAMILY_NAMES = """
    Aguilar Almeida Barbosa Bergmann Bhatt Blackwell Caruso Chowdhury Delgado Desai Donovan Dvorak Fitzgerald Fontaine
    Gallagher Guerrero Hashimoto Henderson Ishikawa Iyer Jimenez Kaminski Karlsson Keller Kruger Lindqvist Lombardi
    Mahmoud Marino Matsuda Molina Mutombo Navarro Ndlovu Okonkwo Osei Parker Patterson Petrovic Rasmussen Reynolds
    Salazar Schroeder Sharma Simmons Soto Stevenson Takeda Vasquez Verma Volkov Wallace Yoshida Zimmermann
    """.split()
NON_NAME_PHRASES = """
    Quality Assurance, Climate Change, Middle Ages, Solar Eclipse, Grand Canyon, Stock Exchange, Supreme Leader,
    Table Tennis, Shopping Cart, Release Notes, Golden Gate, Silicon Graphics, Prime Minister, Civil Liberties,
    Artificial Intelligence, Red Cross, Black Forest, Digital Marketing, Frequently Asked, Related Posts, Ice Hockey,
    Monetary Fund, Olympic Stadium, Visual Basic, Quantum Mechanics, Middle East, Cape Town, Buenos Aires, Sri Lanka,
    Hong Kong, Saudi Arabia, Getting Started, Executive Summary, Further Reading, Modern Art, Nuclear Power, Real Estate
    """.replace("\n   ", "").strip().split(", ")
SENTENCE_TEMPLATES = [
    *(
        "{} met a colleague.",
        "They thanked {} warmly.",
        "We heard about {} yesterday.",
        "{} could not be reached.",
    ),
    *(
        "Nobody mentioned {}, though.",
        "She prefers {} over anything.",
        "Photo: {}",
        "It concerns {} and nothing else.",
    ),
]


def compute_detection_rates(model: NameModel) -> tuple[float, float]:
    """Return the recall on unseen full names and the false positive rate on other capitalised phrases."""
    rng = random.Random(1)
    positives = [
        rng.choice(SENTENCE_TEMPLATES).format(
            f"{rng.choice(GIVEN)} {rng.choice(FAMILY_NAMES)}"
        )
        for _ in range(1000)
    ]
    negatives = [
        template.format(phrase)
        for template in SENTENCE_TEMPLATES
        for phrase in NON_NAME_PHRASES
    ]
    true_positives = sum(len(find_mentions(text, model)) == 2 for text in positives)
    return true_positives / len(positives), sum(
        bool(find_mentions(text, model)) for text in negatives
    ) / len(negatives)


def test_default_model_detects_most_unseen_names_with_few_false_positives():
    model = default_model()
    assert not set(
        " ".join(GIVEN + FAMILY_NAMES + NON_NAME_PHRASES).lower().split()
    ) & {*model.known, *GIVEN_NAMES}
    recall, false_positive_rate = compute_detection_rates(model)
    assert recall > 0.7 and false_positive_rate < 0.15


@pytest.mark.parametrize(
    "text",
    [
        "the GNU General Public License",
        "our Privacy Policy",
        "Rosa Rosa",
        "Ana Ito Lia Rao Ida Ono Eva Abe",
    ],
)
def test_ignores_headings_repeated_words_and_long_capitalised_sequences(text):
    assert find_mentions(text, default_model()) == []


def test_model_learns_context_from_custom_training_sentences():
    model = NameModel.fit(["signed [Zork Blix] today", "bought Zork Blix today"] * 200)
    assert [
        len(find_mentions(f"{verb} Quux Frob", model)) for verb in ("signed", "bought")
    ] == [2, 0]
    with pytest.raises(ValueError, match="both names and other"):
        NameModel.fit(["[Zork Blix]"])
