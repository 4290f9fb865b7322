"""Generate training sentences for the default name model by filling templates with names and other capitalised words.

Person names are random combinations of common given and family names and do not refer to real people.
"""

import random
from collections.abc import Iterator

GIVEN_NAMES = """
    Abdul Adriana Agnieszka Ahmed Aisha Akira Alejandro Alessandro Alexei Ali Amara Amelia Amir Ananya Anders Andrea
    Andrzej Anita Antonio Arjun Arthur Astrid Ayumi Barbara Beatriz Benjamin Bianca Bjorn Brian Bruno Catherine Charles
    Charlotte Chidi Chloe Christopher Claudia Cristina Deepak Dennis Diana Diego Dmitri Donald Dorothy Edward Elif
    Elizabeth Emeka Enrique Eric Esther Farah Fatima Felix Fernando Francesca Gabriel Giovanni Giulia Gregory Hannah
    Haruki Hassan Helen Henrik Henry Hiroshi Ibrahim Ingrid Irina Isabel Jacob Jamal Jason Jennifer Joanna Jonathan
    Jorge Joseph Joshua Karen Karim Katarina Keiko Kenji Kevin Kofi Kwame Lakshmi Leila Leonardo Linda Lorenzo Luis
    Manuel Marco Margaret Marta Martin Matteo Matthew Mehmet Melissa Miguel Mohammed Monica Mustafa Nadia Nancy Naomi
    Natalia Nathan Ngozi Nicholas Nicole Nikolai Olga Oliver Omar Oscar Pablo Patricia Patrick Rachel Rafael Rahul
    Rajesh Ravi Rebecca Ricardo Roberto Rosa Samir Samuel Sandra Sanjay Sebastian Sergei Silvia Simon Stefan Stephanie
    Steven Sunita Sven Takashi Tariq Tatiana Teresa Timothy Tomasz Valentina Veronica Victor Vikram Vladimir Wei
    Wolfgang Xavier Yasmin Yuki Yusuf Zainab
    """.split()

FAMILY_NAMES = """
    Abdullah Adams Adeyemi Allen Alvarez Andersen Anderson Banerjee Bauer Becker Bennett Bernard Bianchi Campbell
    Carter Castillo Chatterjee Chen Choi Clark Cohen Collins Colombo Costa Davies Davis Demir Diallo Diaz Dubois
    Durand Edwards Eriksson Esposito Evans Fernandez Ferrari Fischer Flores Fujimoto Garcia Goldberg Gomez Gonzalez
    Gupta Haddad Hansen Harris Hernandez Hoffmann Horvat Huang Hughes Hussain Ivanov Jackson Jansen Jensen Johansson
    Johnson Jones Kamau Kapoor Kato Kaya Kelly Khan Kim Kobayashi Koch Kovacs Kowalski Kumar Kuznetsov Larsen Laurent
    Lee Lefebvre Levy Lewis Liu Lopez MacDonald Malik Martinez McCarthy Mehta Mendoza Mensah Meyer Miller Mitchell
    Moore Morales Moreau Morgan Morris Müller Murphy Mwangi Nakamura Nelson Nguyen Nielsen Novak Nowak O'Brien Okoye
    Oliveira Olsen Ortiz Papadopoulos Patel Pereira Perez Petrov Phillips Popov Rahman Ramirez Ramos Rao Reddy Reyes
    Ricci Richter Rivera Roberts Robinson Rodriguez Romano Rossi Ruiz Saito Sanchez Santos Sato Schmidt Schneider
    Schulz Shah Silva Singh Smith Sokolov Stewart Sullivan Suzuki Takahashi Tanaka Taylor Thompson Torres Tran Traore
    Turner Vargas Virtanen Wagner Walker Wang Watanabe Weber Williams Wilson Wright Yamamoto Yang Yilmaz Zhang Zhao
    """.split()

# Words used in headings and in the names of institutions, places and products.
NON_PERSON_WORDS = """
    About Academy Access Account Administration Agency Agreement Airport American Analysis Annual Apache Army Article
    Association Atlantic Attribution Avenue Award Bank Bay Board Boulevard Bridge British Building Business Center
    Central Chapter Church City Club College Commission Committee Commons Community Company Conference Contact Control
    Copyright Council County Court Creative Customer Data Department Design Development District Eastern Edition
    Education Empire Energy Engineering European Federal Festival Financial Foundation Free Friday Games General Global
    Government Great Group Guide Health High History Home Hospital Hotel House Human Industry Information Institute
    International Island January Journal Kingdom Lake Language League Learning Library License Machine Management Market
    Media Medical Monday Mountain Museum Music National Network New News North Ocean Office Online Open Pacific Page
    Party Policy Press Privacy Product Project Public Report Republic Research Reserved Review Rights River Road Royal
    School Science Search Security Service Social Society Software Source South Square State States Station Street
    Studio Support System Technology Terms Times Union United University Valley Version War Western Windows World York
    """.split()

# Common sentence-initial words.
SENTENCE_OPENERS = """
    After All Also Although An And Are As At Avec Because Before Both But By Con Dans Das Dear Der Die During Each Ein
    El Even Every For From He Hello Her Here His How However If In Is It La Last Later Le Les Los Many Meanwhile Mit
    Most My Next No Not Now Of On Once Only Or Our Para Please Pour President Professor Senator She Since So Some Thanks
    That The Their Then There These They This To Today Und Une Until We What When Where While Who Why With Yesterday You
    """.split()

_PERSON_TEMPLATES = [
    *(
        "{} said so.",
        "{} told us.",
        "{} wrote it.",
        "{} and her son left.",
        "{} died young.",
        "{} asked why.",
    ),
    *(
        "so says {}.",
        "we met {} there.",
        "written by {} today.",
        "his friend {} came.",
        "she married {} then.",
    ),
    *(
        "a letter from {}, who agreed.",
        "according to {}, yes.",
        "talks with {} ended.",
        "a man named {} called.",
    ),
]
_NON_PERSON_TEMPLATES = [
    *(
        "in {} today.",
        "at {} now.",
        "the {} closed.",
        "under the {} alone.",
        "see our {} here.",
        "a {} opened.",
    ),
    *(
        "of the {} in May.",
        "near {} it is.",
        "read {} first.",
        "on {} only.",
        "this {} applies.",
        "into {} we go.",
    ),
]
_COMMON_TEMPLATES = [
    *(
        "{}",
        "{} is here.",
        "{} was late.",
        "{} has one.",
        "{} and others.",
        "one and {} too.",
        "news of {}.",
    ),
    *(
        "went to {} again.",
        "ready for {} now.",
        "first, {}, second.",
        "it was {}.",
        "knew that {} would.",
    ),
]


def generate_labelled_sentences(count: int = 3000) -> Iterator[str]:
    """Yield synthetic sentences in which square brackets mark every person name and nothing else."""
    rng = random.Random(0)

    def generate_person_name() -> str:
        connector = rng.choice(
            [" "] * 12
            + [" J. ", " M. ", " van ", " de ", f" {rng.choice(GIVEN_NAMES)} "]
        )
        return f"[{rng.choice(GIVEN_NAMES)}{connector}{rng.choice(FAMILY_NAMES)}]"

    def generate_non_person_name() -> str:
        words = rng.sample(NON_PERSON_WORDS, rng.choice([2, 2, 3]))
        words[0] = rng.choice([words[0]] * 4 + [rng.choice(FAMILY_NAMES)])
        return rng.choice([" "] * 20 + [" de "]).join(words)

    for _ in range(count):
        entity, templates = (
            (generate_person_name(), _PERSON_TEMPLATES)
            if rng.random() < 0.5
            else (generate_non_person_name(), _NON_PERSON_TEMPLATES)
        )
        opener_templates = [f"{rng.choice(SENTENCE_OPENERS)} {{}} did."] * 5
        yield rng.choice(templates + _COMMON_TEMPLATES + opener_templates).format(
            entity
        )
    # Add negative examples: a sentence's first word is always capitalised and often precedes a single proper noun.
    for _ in range(count // 4):
        yield f"{rng.choice(SENTENCE_OPENERS)} {rng.choice(FAMILY_NAMES)} {rng.choice(['is', 'was', 'and', 'has'])} more."
