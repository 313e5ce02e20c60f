"""Synthetic sentences with both person names and other capitalised words. Names are annotated as [person|...]."""

import random

# Common given names and family names of several languages.
GIVEN_NAMES = """
    Ahmed Aisha Alex Ali Alice Ana Andrew Anna Antonio Barbara Ben Carlos Carmen Charles Chris Claire Daniel David Diego
    Elena Elizabeth Emily Emma Eric Fatima George Hannah Hans Helen Hiroshi Ivan Jack James Jean Jennifer Jessica John
    Jose Joseph Juan Julia Karen Kevin Laura Linda Lisa Luis Marie Martin Mary Matthew Michael Mohammed Nina Olga Omar
    Patricia Paul Peter Pierre Priya Rachel Raj Richard Robert Sam Sarah Sofia Stefan Steven Susan Thomas Tom Wei
    William
""".split()
FAMILY_NAMES = """
    Adams Anderson Baker Becker Brown Campbell Chen Clark Cohen Davis Diaz Dubois Evans Fernandez Fischer Garcia Gupta
    Hansen Harris Hernandez Hoffmann Ivanov Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Lewis Lopez Martinez
    McDonald Miller Moore Moreau Müller Murphy Nguyen O'Brien Patel Petrova Roberts Rossi Sanchez Schmidt Silva Singh
    Smith Suzuki Tanaka Taylor Thompson Walker Wang Williams Wilson Wright Zhang
""".split()
PLACES = """
    Africa America Asia Australia Berlin Boston Brazil California Canada Chicago China England Europe France Germany
    India Italy Japan London Madrid Mexico Paris Rome Russia Spain Texas Tokyo
""".split()
TIME_WORDS = """
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September
    October November December Christmas Easter
""".split()
ROLES = """
    Agent Assistant Author Captain Client Coach Colleagues Customer Director Doctor Editor Engineer Friends Judge Madam
    Manager Mayor Minister Nurse Officer President Professor Reader Senator Sir Student Team User Witness
""".split()
# Leading modifiers and trailing head nouns for the names of organisations, places and other non-person entities.
MODIFIERS = """
    Advanced Annual Central Data Digital East English European Federal First General Getting Global Grand Great Human
    International Lake Learning Marketing Medical Mount National New North Open Operating Privacy Public Royal San
    Social South Technical United West World
""".split()
HEAD_NOUNS = """
    Act Agency Airport Association Avenue Bank Bridge Center City Club College Committee Company Corporation Council
    County Court Department Foundation Group Guide Hall Hospital Hotel Inc Institute Island Library Ltd Management
    Museum Network News Office Park Policy Report Resources River Road School Service Services Society Square States
    Station Street Support Systems Times University Valley
""".split()
SENTENCE_STARTERS = """
    A After All Also Although An And As At Because Before But By Das Der Die Each El Every For From He Her Here His How
    However I If In It La Later Le Les Los Many Meanwhile Most My No Now On One Our Please She Since So Some That The
    Their Then There These They This Those Today Unfortunately We What When While Why With Yes Yesterday You Your
""".split()
STOP_WORDS = """
    a and are as at by de der die el en et for in is ist it la le of on que that the to und was with y
""".split()
SUBJECT_VERBS = """
    added admitted agreed answered argued arrived asked believes called claimed confirmed declined denied died explained
    joined laughed left lives noted promised recalled replied reported said says signed smiled spoke testified thinks
    told visited wants won works writes wrote
""".split()
OBJECT_VERBS = (
    "ask call contact email help invite join meet phone see tell thank".split()
)

PERSON_TEMPLATES = """
    {p} {act} {rest} | {p} {act} that {rest} | {p} has {act} {rest} | {opener} {p} {act} {rest}
    {role} {p} {act} {rest} | {role} {p} was {rest} | {Handling} {p} for {rest} | Please {handling} {p} {rest}
    {p} was born in {place}. | {p}, 42, {act} {rest} | {p}, who {act} {rest} | {p}, a {rest} | {p} and her {rest}
    {p} and his {rest} | {start}, said {p}. | {start}, {p} {act}. | {start}, according to {p}. | {start} by {p}.
    {start} with {p} on {time}. | {start} to {p} at {thing}. | {start} named {p} {rest} | {start} told {p} {rest}
    {start} asked {p} to {rest} | {start} met {p} in {place}. | {start} {p}'s {rest} | {start} {p} and {q} {rest}
    My colleague {p} {rest} | Her husband {p} {rest} | His daughter, {p}, {rest} | Our friend {p} {rest}
    Hi {p}, {rest} | Hello {p}! | Thanks, {p}. | Thanks to {p} for {rest} | Written by {p}. | From: {p}.
    {p} of {thing} {act} {rest} | {p} from {place} {act} {rest} | {opener} {p} will {rest} | {start} that {p} {rest}
    {start} {p} {rest} | {start}, {p}, {rest} | {start} {word} {p}. | {Word} {p} {word}ed {rest} | {q} {word}ed {rest}
    {start} for {p} {rest} | {start} {role} {p} {rest} | {Word} {q} {small} {rest} | {q} {rest} | {start} {q} {rest}
    Sincerely, {q}. | Kind regards, {q}. | Dear {q}, {rest} | {Handling} {q} {rest} | {opener} {q} {rest}
"""
NON_PERSON_TEMPLATES = """
    {start} in {place}. | {start} from {place} to {place}. | {start} near {place} {rest} | {start} across {place} {rest}
    {start} of {place} {rest} | {start} in {place}, {rest} | {start} moved to {place} {rest} | {start} on {time} {rest}
    {start} in {time}. | {start} by {time}. | {start} last {time}, {rest} | {start} until {time}. | {time} was {rest}
    {start} the {thing} {rest} | The {thing} {act} {rest} | {thing} {act} {rest} | {start} at {thing}. | {thing}.
    {start} a {thing} {rest} | {start} our {thing}. | {start} {small} {thing} {rest} | {start} the {role} {rest}
    {start} and I {act} {rest} | {start} the {Word} {rest} | {start} die {Word} {rest} | {start} using {Word} {rest}
    {start} {Word} {Word} {Word} {rest} | {Word} from {rest} | {Word} of {rest} | {Word}, a {rest} | {Word} has {rest}
    {start} on {Word}. | {start} {WORD} {rest} | {Word}s {small} {rest} | {Word}ing {rest} | {Word}tion {rest}
    {Word}, {Word}, {Word} {Word}. | {start} the {Word} {Other} {rest} | {start} the {Word} {Other}, {rest}
    The {Word} {Other} {rest} | {start} {Word} {Other}ing {rest} | {Word} {word}ed {rest} | {start} {Word} {word}ed.
    {opener} {Small}. | {Word} {Small} {rest} | {Small} {Word} {rest} | {Small} {rest} | {Small}. | {Word} {Other}.
    Dear {role},
"""
FILLER_TEMPLATES = "{Word} {rest} | {Word}, {rest} | {Word}. | {start} {Word} {rest} | {start}, {Word} {rest} | {LOUD}"


def generate_pseudoword(rng: random.Random) -> str:
    """Generate a pseudoword to simulate out-of-vocabulary tokens, which make up most of a tagger's input."""
    syllable_parts = (
        [*"bcdfghklmnprstvwz", "ch", "st", "th", ""],
        "aeiou",
        [*"dlnrst", "ng", *[""] * 5],
    )
    return "".join(
        rng.choice(choices)
        for _ in range(rng.randint(2, 3))
        for choices in syllable_parts
    )


def generate_role(rng: random.Random) -> str:
    return rng.choice(
        ["", "", f"{rng.choice(MODIFIERS)} ", f"{generate_pseudoword(rng).title()}ing "]
    ) + rng.choice(ROLES)


def generate_sentences(rng: random.Random) -> list[str]:
    """Generate a few sentences about one person, one place and one other named entity, plus filler sentences."""

    def sample_name(words: list[str]) -> str:
        return rng.choice([rng.choice(words), generate_pseudoword(rng).title()])

    def generate_filler() -> str:
        return " ".join(
            rng.choice([rng.choice(STOP_WORDS), generate_pseudoword(rng)])
            for _ in range(rng.randint(1, 4))
        )

    given_name, family_name, place = map(
        sample_name, (GIVEN_NAMES, FAMILY_NAMES, PLACES)
    )
    middle_name = rng.choice([""] * 8 + [f"{sample_name(GIVEN_NAMES)} "])
    entity = " ".join(
        [
            *(sample_name(MODIFIERS) for _ in range(rng.randint(1, 2))),
            rng.choice(HEAD_NOUNS),
        ]
    )
    templates = [
        *rng.choices(_parse_templates(PERSON_TEMPLATES), k=rng.randint(0, 3)),
        *rng.choices(_parse_templates(NON_PERSON_TEMPLATES), k=3),
    ]
    sentences = []
    for index, template in enumerate(
        [*templates, *rng.choices(_parse_templates(FILLER_TEMPLATES), k=3)]
    ):
        word, object_verb = generate_pseudoword(rng), rng.choice(OBJECT_VERBS)
        person = f"{given_name} {middle_name}{family_name}"
        if (
            index
            and rng.random() < 0.7
            or "{p} {act}" in template
            and rng.random() < 0.3
        ):
            person = rng.choice([given_name, family_name])
        values = {
            "p": f"[person|{person}]",
            "q": f"[person|{sample_name(GIVEN_NAMES)} {sample_name(FAMILY_NAMES)}]",
            "start": f"{sample_name(SENTENCE_STARTERS)} {generate_filler()}",
            "rest": f"{generate_filler()}.",
            "word": generate_pseudoword(rng),
            "Small": rng.choice(STOP_WORDS).title(),
            "Other": generate_pseudoword(rng).title(),
            "LOUD": f"{generate_filler()}, {word} {generate_pseudoword(rng)}, {generate_filler()}.".upper(),
            **{
                "place": place,
                "thing": entity,
                "role": generate_role(rng),
                "Word": word.title(),
                "WORD": word[:4].upper(),
            },
            **{
                "handling": object_verb,
                "Handling": object_verb.title(),
                "opener": rng.choice(SENTENCE_STARTERS),
            },
            **{
                "act": rng.choice(SUBJECT_VERBS),
                "small": rng.choice(STOP_WORDS),
                "time": rng.choice(TIME_WORDS),
            },
        }
        sentences.append(template.format(**values))
    # Simulate repeated boilerplate and ordinary words that start several sentences.
    sentences += sentences[-2:] * rng.choice([0, 0, 0, 0, 0, 4])
    return sentences + [
        f"{word.title()} {generate_filler()}." for _ in range(rng.choice([0, 0, 1, 3]))
    ]


def _parse_templates(raw_templates: str) -> list[str]:
    return [
        template.strip()
        for line in raw_templates.strip().splitlines()
        for template in line.split("|")
    ]
