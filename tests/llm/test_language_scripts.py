"""Languages whose scripts have more letters together than there are codes; the texts are made up of random syllables."""
import random

from molar.llm import language


def texts(first: int, letters: int, seed: int, count: int) -> list[str]:
    """Words drawn from a fixed list of the language, in letters from ``first`` on."""
    words = random.Random(first)
    known = ["".join(chr(first + words.randrange(letters)) for _ in range(words.randint(1, 5))) for _ in range(150)]
    draw = random.Random(seed)
    return [" ".join(draw.choices(known, k=60)) for _ in range(count)]


SCRIPTS = {"latin": (0x61, 26), "cyrillic": (0x430, 32), "han": (0x4E00, 900), "hangul": (0xAC00, 1200), "hiragana": (0x3042, 80)}


def test_every_script_is_named():
    model = language.fit({name: texts(*script, seed=1, count=40) for name, script in SCRIPTS.items()})
    for name, script in SCRIPTS.items():
        assert {found for found, _ in language.identify(texts(*script, seed=2, count=30), model)} == {name}
    assert max(model.letters.values()) <= 255
