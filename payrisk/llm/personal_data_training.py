"""Train the PII model on annotated texts, or on weak labels when annotations are unavailable.

Weak labels come from a bounded sample of the corpus. Sampled passages are labelled with regexes,
and synthetic examples are generated by inserting other formats and non-PII numbers into text built
from the sample. These teach the model to detect what the regexes miss and avoid false positives.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    regexp_instr,
    shiftrightunsigned,
    xxhash64,
)

from payrisk.llm.personal_patterns import (
    PATTERN_KINDS,
    Span,
    passes_luhn,
    pattern_spans,
)
from payrisk.llm.semi_crf import Candidates, SemiMarkovCrf, fit_crf
from payrisk.llm.span_features import Tokens

KINDS = (*PATTERN_KINDS, "secret", "iban", "ssn")

# Templates for each kind, with the entity in braces. Placeholders: # is a digit, L a valid Luhn
# check digit and N an invalid one, O an octet (0-255) and B an out-of-range one, W a word,
# T a top-level domain, K a random key, H up to four hex digits, C a country code and U a bank code.
FORMATS = {
    "email": [
        "{W@W.T}",
        "{W.W@W.T}",
        "{W.##@W#.W.T}",
        "{W_W@W.W.T}",
        "{W at W dot T}",
        "{W.W at W dot T}",
        "{W [at] W [dot] T}",
        "{W(at)W(dot)T}",
        "{W @ W.T}",
        "{W[at]W.T}",
        "{W.W[at]W.T}",
    ],
    "ip": [
        "{O.O.O.O}",
        "{O.O.O.O}:####",
        "{O[.]O[.]O[.]O}",
        "{O dot O dot O dot O}",
        "{2###:H:H:H:H:H:H:H}",
        "{2###:H::H:H:H}",
        "{2###:H:H::H}",
        "{fe80::H:H:H:H}",
    ],
    "card": [
        "{4##############L}",
        "{5### #### #### ###L}",
        "{4###-####-####-###L}",
        "{4###.####.####.###L}",
        "{37## ###### ####L}",
        "{34############L}",
    ],
    "phone": [
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "{0## #### ####}",
        "{1-###-###-####}",
        "{(###) ### ####}",
        "{### ### ####}",
        "{0# ## ## ## ##}",
        "{0#.##.##.##.##}",
        "{0###/#######}",
    ],
    "secret": [
        "password={K}",
        'token = "{K}"',
        "api_key: {K}",
        "Bearer {K}",
        "secret='{K}'",
    ],
    "iban": [
        "{C## #### #### #### #### ##}",
        "{C## #### #### #### #### ####}",
        "{C####################}",
        "{C## #### #### #### #### #### ###}",
        "{C## U #### #### #### ##}",
    ],
    "ssn": ["{###-##-####}"],
    None: [
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#.#",
        "#.##.#",
        "$#,###.##",
        "##%",
        "20##-0#-1#",
        "1#/0#/20##",
        "1#:3#",
        "19##-20##",
        "#######",
        "4##############N",
        "B.O.B.O",
        "5### #### #### ###N",
        "# ## ### ##",
        "@W",
        "W#",
        "W dot W",
        "W at W",
        "commit K",
        "1#:3#:5#",
        "C##",
        "978-#-##-######-#",
        "## ### ###",
    ],
}

Example = tuple[str, Sequence[Span]]

_PASSAGE_CHARS = 160
# Number of texts sampled per requested passage. Texts containing digits or "@" take priority.
_TEXTS_PER_PASSAGE = 20
_PLAIN_WORDS = (
    "please write to us or call about the order on this page before noon".split()
)
_NAMED_SECRET = re.compile(
    r"(?i)(?:password|token|secret|api_key)\W{1,4}([a-z]*\d[a-z0-9]{7,})"
)


def fit_personal_data(examples: Sequence[Example]) -> SemiMarkovCrf:
    """Fit a model on short texts annotated with spans of the types in `KINDS`.

    A span that is not a candidate segment (e.g. because it is too long) gets the outside label.
    """
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    batches = list(tokens.candidates())
    if not batches:
        raise ValueError("No example holds anything that could be personal data")
    candidates = Candidates(
        *(np.concatenate(field, axis=-1) for field in zip(*batches))
    )
    gold_labels = {
        (example_idx, span.start, span.end): KINDS.index(span.kind) + 1
        for example_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    first = candidates.starts
    last = candidates.ends - 1
    span_keys = np.stack([tokens.text[first], tokens.starts[first], tokens.ends[last]])
    labels = np.array([gold_labels.get(key, 0) for key in zip(*span_keys.tolist())])
    return fit_crf(candidates, labels, tokens.bounds, len(KINDS))


def train_personal_data(
    documents: DataFrame,
    max_passages: int = 400,
    examples_per_format: int = 32,
    seed: int = 0,
) -> SemiMarkovCrf:
    """Fit a model on weak labels, using one short passage from each of up to `max_passages` texts.

    If the corpus is empty, the model is trained only on synthetic examples from `FORMATS`.
    """
    anchor_pos = regexp_instr("text", lit("[0-9@]"))
    passage_col = expr(
        f"substring(text, greatest(at - {_PASSAGE_CHARS // 2}, 1), {_PASSAGE_CHARS})"
    )
    sample_fraction = _TEXTS_PER_PASSAGE * max_passages / max(documents.count(), 1)
    sampled = (
        documents.filter(
            shiftrightunsigned(xxhash64("text", lit(seed)), 1) < sample_fraction * 2**63
        )
        .select("text", anchor_pos.alias("at"))
        .select(passage_col.alias("passage"), (col("at") == 0).alias("is_plain"))
        .distinct()
        .orderBy(asc_nulls_last("is_plain"), xxhash64("passage", lit(seed)))
    )
    passages = sorted({row.passage or "" for row in sampled.take(max_passages)})
    rng = random.Random(seed)
    examples = [
        *map(_apply_weak_labels, passages),
        *_generate_synthetic_examples(passages, examples_per_format, rng),
    ]
    rng.shuffle(examples)
    return fit_personal_data(examples)


def _apply_weak_labels(passage: str) -> Example:
    text = passage.partition(" ")[2].rpartition(" ")[0]
    secrets = (Span("secret", *match.span(1)) for match in _NAMED_SECRET.finditer(text))
    return text, [*pattern_spans(text), *secrets]


def _generate_synthetic_examples(
    passages: Sequence[str], count: int, rng: random.Random
) -> Iterator[Example]:
    words = " ".join(passages).split()
    context_words = _PLAIN_WORDS + [
        word for word in words if not re.search(r"[\d@]", word)
    ]
    names = [word for word in context_words if word.isalpha() and len(word) > 3]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "B": lambda: str(rng.randrange(256, 1000)),
        "W": lambda: rng.choice(names).lower(),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "edu"]),
        "K": lambda: "a1" + rng.randbytes(rng.randrange(4, 20)).hex(),
        "H": lambda: f"{rng.randrange(rng.choice([256, 65536, 65536])):x}",
        "C": lambda: rng.choice("AT BE CH DE ES FR GB IE IT NL PL PT SE".split()),
        "U": lambda: "".join(rng.choices(string.ascii_uppercase, k=4)),
    }

    def render_template(template: str) -> str:
        rendered = ""
        for i, char in enumerate(template):
            if char in "LN":
                digits = "".join(filter(str.isdigit, rendered))
                allowed_digits = [
                    x for x in string.digits if passes_luhn(digits + x) == (char == "L")
                ]
                rendered += rng.choice(allowed_digits)
            else:
                is_literal = char not in generators or template[i + 1 : i + 2].islower()
                rendered += char if is_literal else generators[char]()
        return rendered

    templates = [
        (kind, template)
        for kind, kind_templates in FORMATS.items()
        for template in kind_templates
    ]
    for primary_template in templates * count:
        text = " ".join(rng.choices(context_words, k=rng.randrange(5)))
        spans = []
        for kind, template in [
            primary_template,
            *rng.choices(templates, k=int(rng.random() < 0.2)),
        ]:
            prefix, _, rest = render_template(template).partition("{")
            entity, _, suffix = rest.partition("}")
            text += " " + prefix
            spans += [Span(kind, len(text), len(text) + len(entity))] if kind else []
            text += entity + suffix + rng.choice(["", "", "", ".", ",", "!", ";"])
        yield " ".join([text, *rng.choices(context_words, k=rng.randrange(5))]), spans
