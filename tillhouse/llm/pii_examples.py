"""Synthetic labelled sentences for training the PII tagger when no annotated corpus is available."""

import random
import re
from collections.abc import Iterator

from tillhouse.llm import name_examples
from tillhouse.llm.pii_mentions import NAME_CUES, NUMBER_CUES, TITLES, passes_luhn

Example = tuple[str, list[tuple[str, int, int]]]

# Each scenario has an opening sentence and optional follow-ups, in any order. [kind|...] annotates a PII span.
SCENARIO_TEMPLATES = [
    (
        "We met {title} [person|{first} {last}] there.",
        ["[person|{last}] agreed.", "We thanked [person|{first}] later."],
    ),
    (
        "Ask {title}. [person|{last}] about it.",
        ["[person|{last}] was away.", "It went to [person|{last}] by post."],
    ),
    (
        "{introduction} [person|{first} {last}] and more.",
        ["[person|{first}] left.", "So said [person|{first} {last}]."],
    ),
    (
        "{introduction} [person|{first}], thanks.",
        ["[person|{first}] knows.", "Then [person|{first}] wrote."],
    ),
    (
        "{introduction} {nobody}, thanks.",
        ["{nobody} may read this.", "It is for {nobody} too."],
    ),
    (
        "Write to [email|{user}@example.org] now.",
        ["Or find [email|{user}] online.", "[person|{first} {last}] replies."],
    ),
    ("It came from [ip|10.{byte}.{byte}.{byte}] today.", ["That was in {year}."]),
    (
        "Reach us on [phone|+1 {dialled}] today.",
        ["Or [phone|{dialled}] at night.", "Try [phone|{local}] again."],
    ),
    (
        "Reach us on [phone|+44 {spaced}] today.",
        ["Use [phone|{spaced}] there.", "It {ending} in [phone|{line}]."],
    ),
    (
        "Our {phone}: [phone|{spaced}] by day.",
        ["Again, [phone|{joined}] it is.", "We moved in {year}."],
    ),
    (
        "Please {phone} [phone|{joined}] soon.",
        ["Note [phone|{spaced}] down.", "Then [phone|{local}] rang."],
    ),
    ("Leave word at [phone|{dialled}] instead.", ["Yes, [phone|{joined}] works."]),
    (
        "We charged [card|{valid}] once.",
        ["The one {ending} in [card|{tail}] paid.", "Room {tail} was free."],
    ),
    (
        "My {card} is [card|{mistyped}] I think.",
        ["So [card|{mistyped}] failed.", "It {ending} in [card|{wrong_tail}]."],
    ),
    (
        "Paid by [card|{valid}] {year} as agreed.",
        ["It went with {mistyped} [card|{valid}] then."],
    ),
    (
        "Noted [phone|+1 ({area}) {local}] {mistyped} today.",
        ["It took {amount} tries."],
    ),
    (
        "Noted [phone|+1 ({area}) {local}] [card|{valid}] today.",
        ["Then [card|{valid}] {mistyped} came."],
    ),
    (
        "The {other} {joined} is closed.",
        ["See {joined} above.", "As of {date} it was open."],
    ),
    ("The {other} {dialled} is closed.", ["It took {amount} steps."]),
    (
        "It shows {mistyped} on the label.",
        ["Again {mistyped} came up.", "The sum was {amount} in {year}."],
    ),
    (
        "We counted {joined} of them.",
        ["Not {spaced} as said.", "The lease {ending} in {year}."],
    ),
    (
        "We will {phone} on {date} or in {year}.",
        ["The {card} came on {date}.", "A {phone} costs {amount} now."],
    ),
]


def generate_synthetic_examples(
    count: int, seed: int = 0, with_prose: bool = False
) -> Iterator[Example]:
    """Yield short documents built from up to three scenarios, each with its spans as (kind, start, end).

    ``with_prose`` replaces most scenarios with sentences about people, places and other named entities.
    """
    rng = random.Random(seed)
    for _ in range(count):
        sentences = name_examples.generate_sentences(rng) if with_prose else []
        for opening, follow_ups in rng.sample(
            SCENARIO_TEMPLATES, rng.randint(0, 1) if with_prose else rng.randint(1, 3)
        ):
            values = _sample_template_values(rng)
            sentences += [
                template.format(**values)
                for template in (opening, *rng.choices(follow_ups, k=rng.randint(0, 4)))
            ]
        rng.shuffle(sentences)
        text, spans = "", []
        for prefix, kind, value in re.findall(
            r"([^[]*)(?:\[(\w+)\|([^]]*)])?", " ".join(sentences)
        ):
            text += prefix + value
            spans += [(kind, len(text) - len(value), len(text))] if kind else []
        yield text, spans


def _sample_template_values(rng: random.Random) -> dict[str, str]:
    def sample_digits(count: int) -> str:
        return "".join(rng.choices("123456789", k=count))

    first_name, last_name = (name_examples.generate_pseudoword(rng) for _ in range(2))
    area_code = sample_digits(3)
    exchange = sample_digits(3)
    line_number = sample_digits(4)
    card_prefix = "4" + sample_digits(14)
    valid_card = next(
        card_prefix + check_digit
        for check_digit in "0123456789"
        if passes_luhn(card_prefix + check_digit)
    )
    invalid_card = card_prefix + str((int(valid_card[-1]) + 1) % 10)
    separator = rng.choice(["", " ", "-"])
    cue_words = {**NUMBER_CUES, "title": TITLES, "introduction": NAME_CUES}
    return {
        **{cue: rng.choice(choices.split("|")) for cue, choices in cue_words.items()},
        "first": first_name.title(),
        "last": last_name.title(),
        "nobody": name_examples.generate_role(rng),
        "user": first_name + rng.choice("._") + last_name,
        "byte": str(rng.randrange(256)),
        "dialled": rng.choice(
            [
                f"({area_code}) {exchange}-{line_number}",
                f"{area_code}-{exchange}-{line_number}",
            ]
        ),
        "spaced": f"{area_code} {exchange} {line_number}",
        "joined": area_code + exchange + line_number,
        "local": f"{exchange}-{line_number}",
        "area": area_code,
        "line": line_number,
        "valid": separator.join(re.findall("....", valid_card)),
        "tail": valid_card[-4:],
        "mistyped": separator.join(re.findall("....", invalid_card)),
        "wrong_tail": invalid_card[-4:],
        "year": str(rng.randint(1950, 2030)),
        "date": f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        "amount": sample_digits(rng.randint(4, 6)),
    }
