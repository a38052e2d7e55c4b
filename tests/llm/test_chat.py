import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from goldsmith.llm import chat
from goldsmith.llm.chat_template import Const, For, Print, TemplateError, compile_template, parse

#: Chat turns here are made up for the test.
PIECES = ["<", "[", "\\", "/", "s>", "INST]", "</s>", "<s>", "[INST]", "[/INST]", "<\\/s>", "é", "\n", " ", "ok"]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_protection_is_reversible(text):
    assert chat.unprotect(chat.protect(text)) == text
    assert not any(c in chat.protect(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_templates():
    render = compile_template("{% for m in items %}{% if loop.first %}>{% elif m.n == 2 %}two{% else %}{{ m.n ~ '\\n' | upper }}{% endif %}"
                              "{% generation %}{{ m.text | trim }}{% endgeneration %}{% if not loop.last and true %},{% endif %}{% endfor %}{{ nobody.x }}")
    text, spans = render(items=[{"n": i, "text": t} for i, t in ((1, " a "), (2, "é"), (3, ""))])
    assert text == ">a,twoé,3\n"
    assert [text[a:b] for a, b in spans] == ["a", "é"]


def test_constants_are_folded():
    tree = parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}no{% else %}c{% endif %}{% for x in y %}{{ 'd' | upper }}{% endfor %}", {"upper": str.upper})
    assert tree[0] == Print(Const("ab1c"))
    assert isinstance(tree[1], For) and tree[1].body == (Print(Const("D")),)


@pytest.mark.parametrize("source", ["{{ a.b( }}", "{{ a() }}", "{{ x | eval }}", "{% if a %}", "{% include 'x' %}", "{{ 1 + 1 }}", "{{ a.'b' }}", "{{ }}", "{% endif %}"])
def test_other_code_is_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_python_objects_stay_out_of_reach():
    assert compile_template("{{ m.__class__ }}{{ m.text.__len__ }}")(m={"text": "x"})[0] == ""


def test_conversations_come_back(spark):
    rng = random.Random(2)
    text = lambda: rng.choice([None, "", "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[INST]"]), text(), "x") for c in [*range(60), None] for t in range(rng.randint(1, 6))]
    rows += [(70, t, "user", str(t), "x") for t in range(3000)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, learn string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        r = got.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{t}\n" for _, role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert not got


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns).collect() == []
