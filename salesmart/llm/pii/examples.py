"""Generate synthetic training examples for an unlabelled corpus.

Synthetic PII and hard negatives are inserted between words from the corpus. In the templates below,
``#`` is a digit, ``~`` a nonzero digit, ``%`` a hexadecimal digit, ``^`` an uppercase letter,
``*`` a corpus word and ``&`` a capitalized corpus word. ``<role>`` is a cue word.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from salesmart.llm.pii.patterns import Span
from salesmart.llm.pii.segments import CUE_WORDS
from salesmart.llm.pii.tagger import Example

_DATE_TEMPLATES = (
    "19##-0~-1#",
    "1#/0~/19##",
    "0~.0~.19##",
    "~ <month> 19##",
    "<month> 2#, 19##",
)

# Maps each entity kind to its prefix templates and value templates.
_ENTITY_TEMPLATES = {
    "name": (
        (
            "<title> ",
            "<title>. ",
            "Dear ",
            "Dear <title>. ",
            "my name is ",
            "Name: ",
            "signed by ",
            "Regards, ",
            "Sincerely, ",
            "Attn: ",
        ),
        ("&", "& &", "& &", "& ^. &", "& &-&", "& & &"),
    ),
    "address": (
        ("", "", "at ", "Address: "),
        (
            "~ & <street>",
            "~# & <street>",
            "~## & <street>",
            "~### & <street>",
            "~## & & <street>",
        ),
    ),
    "birth_date": (
        ("born ", "born on ", "DOB: ", "date of birth: ", "birthday is "),
        _DATE_TEMPLATES,
    ),
    "account": (
        ("", "", "", "card ", "IBAN: ", "account number "),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
            "^^## #### #### #### #### ##",
            "^^####################",
            "^^##^^^^##############",
        ),
    ),
    "national_id": (("", "SSN ", "SSN: ", "ssn is "), ("###-##-####",)),
    "passport": (
        ("passport ", "Passport no. ", "passport number "),
        ("^########", "^^#######"),
    ),
    "local_phone": (
        ("", "", "call ", "Tel: ", "phone ", "mobile: ", "Fax "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "spelled_email": (
        ("", "", "mail "),
        (
            "* at * dot com",
            "* [at] * [dot] org",
            "*(at)*(dot)net",
            "* at * dot * dot edu",
            "*.* [at] * [dot] com",
        ),
    ),
    "ipv6": (
        ("", "", "from "),
        (
            "2###:%%#%:#%%%:%%%#:#%%:%#%%:%#%:#%%%",
            "2###:%%#::#%%%:%#%",
            "fe80::#%%:%#%%:%%#%:#%%%",
        ),
    ),
}

# Text that resembles PII but should not be tagged.
_HARD_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    *(f"released on {date}" for date in _DATE_TEMPLATES),
    "~",
    "~#",
    "~##",
    "19##",
    "in 20##",
    "~####",
    "19##-20##",
    "~,###,###",
    "~ ~# ~# ~##",
    "version ~.#",
    "Version ~.#.#",
    "& ^^-^^ ~.#",
    "v~.##.#",
    "$~##.##",
    "~#.# percent",
    "1#:##:##",
    "pages ~##-~##",
    "ISBN 978-#-###-#####-#",
    "order ~#######",
    "1#########",
    "1############",
    "~#.####, -~#.####",
    "3##.4##.#.#",
    "%%#%%%%",
    "#%%%%%%%-%#%%-4%%%-%%#%-%%%#%%%%%%%%",
    'key = "' + "%" * 40 + '"',
    "%" * 32,
    "~# & &",
    "Chapter ~# &",
    "^^####",
    "call ~ times",
    "the name of *",
    "name * *",
    "name. &",
    "dear *",
    "Dear * and *",
    "signed * *",
    "a dot *",
    "the dot com *",
    "* at * *",
    "miss * *",
    "~# ms * *",
    "~## * st *",
)

_SUFFIXES = (
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    "!!",
    "?",
    "***",
    " |",
    "%",
    "#",
    "$",
    "&",
)
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "~": "123456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
}
_FILLER_WORDS = (
    "we went over the plan again and then it was sent to all of them for review"
)


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return rng.choice(CUE_WORDS[match[1]].split()).title()
        if match[0] in _PLACEHOLDER_CHARSETS:
            return rng.choice(_PLACEHOLDER_CHARSETS[match[0]])
        word = rng.choice(words)
        return word.title() if match[0] == "&" else word.lower()

    return re.sub(r"<(\w+)>|[#~%^*&]", fill_placeholder, template)


def generate_synthetic_examples(snippets: Sequence[str], count: int) -> list[Example]:
    """Generate deterministic lines of snippet text, each with one or two filled templates.

    Snippet words containing a digit or ``@`` are dropped, as they may be real, unlabelled PII.
    """
    rng = random.Random(0)
    contexts = [
        re.sub(r"\S*[0-9@]\S*", "", text).split() for text in (*snippets, _FILLER_WORDS)
    ]
    contexts = [context for context in contexts if context]
    words = sorted({word for context in contexts for word in context if word.isalpha()})
    words = [word for word in words if len(word) > 2]

    def sample_context() -> str:
        context = rng.choice(contexts)
        start = rng.randrange(len(context))
        return "".join(f"{word} " for word in context[start : start + rng.randrange(5)])

    examples = []
    for _ in range(count):
        line, spans = sample_context(), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.45:
                line += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), words, rng)
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                prefix, entity = (
                    _fill_template(rng.choice(options), words, rng)
                    for options in _ENTITY_TEMPLATES[kind]
                )
                line += prefix + entity
                spans.append(Span(kind, len(line) - len(entity), len(line)))
            line += f"{rng.choice(_SUFFIXES)} {sample_context()}"
        examples.append(Example(line, spans))
    return examples
