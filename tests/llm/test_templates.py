import pytest
from hypothesis import given
from hypothesis import strategies as st

from playlake.llm import templates
from playlake.llm.templates import (
    Apply,
    Const,
    For,
    Name,
    Output,
    RenderBuffer,
    TemplateError,
)

# Sample conversation as (role, content) pairs.
MESSAGES = [("system", " Be brief. "), ("user", "Hi"), ("assistant", "Hello")]


def render_with_spans(source: str, **variables) -> tuple[str, list[str]]:
    render = templates.compile_template(source, variables)
    buffer = RenderBuffer()
    for index, message in enumerate(MESSAGES):
        render(buffer, *message, index, len(MESSAGES))
    text = "".join(buffer.parts)
    return text, [text[start:end] for start, end in buffer.spans]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ loop.index }}/{{ loop.length }} ", "1/3 2/3 3/3 "),
        ("{{ m['role'][0] | upper ~ (m.content | trim | length) }}", "S9U2A5"),
        ("{{ 'x' if loop.index0 % 2 == 0 and not loop.last else '-' }}", "x--"),
        (
            "{{ m.role not in ['user', 'tool'] }}{{ m.missing or '.' }}",
            "True.False.True.",
        ),
        (
            "{% if loop.first %}a{% elif m.role == 'user' %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{% set x = 1 %}{% if loop.last %}{% set x = x + 4 %}{% endif %}{{ x }}",
            "115",
        ),
        ("{% if loop.first %}{% set y = m.role %}{% endif %}[{{ y }}]", "[system][][]"),
        ("  {{- '}}' ~ \"\\n\" -}}  {# {{ no }} #}", "}}\n" * 3),
        ("{{ m.content | replace('l', '') }}", " Be brief. HiHeo"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert render_with_spans(wrap_in_message_loop(body))[0] == expected


def test_string_literals_support_standard_escape_sequences():
    assert (
        render_with_spans(
            r"{{ '\t\r\n\\n\'\x41\u00e9\U0001F600\0\dé' }}" + wrap_in_message_loop("")
        )[0]
        == "\t\r\n\\n'Aé😀\0\\dé"
    )


@pytest.mark.parametrize("operator, other", [("or", "=="), ("and", "!=")])
def test_long_boolean_chain_is_flattened_and_short_circuits(operator, other):
    chain = f" {operator} ".join(f"loop.index {other} {n}" for n in range(1000))
    source = wrap_in_message_loop(f"{{{{ {chain} {operator} m.role[99] }}}}")
    assert (
        len(
            templates.fold_constants(templates.parse(source), {})[0]
            .body[0]
            .value.arguments
        )
        == 1001
    )
    assert render_with_spans(source)[0] == str(operator == "or") * 3


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["and", "or"]),
            st.sampled_from(["0", "2", "''", "i", "not i"]),
        ),
        min_size=1,
    )
)
def test_boolean_chains_match_python_semantics(terms):
    chain = " ".join(token for term in terms for token in term).partition(" ")[2]
    expected = "".join(str(eval(chain, {"i": i})) for i in range(3))
    assert (
        render_with_spans(
            wrap_in_message_loop("{% set i = loop.index0 %}{{ " + chain + " }}")
        )[0]
        == expected
    )


@pytest.mark.parametrize(
    "doubled", ["a ~ a", "a + a", "[a, a]", "a | replace('', a)", "a | escape"]
)
def test_rejects_exponential_value_growth(doubled):
    assignments = f"{{% set a = {doubled} %}}" * 60
    with pytest.raises(TemplateError, match="more than"):
        templates.compile_template(
            wrap_in_message_loop(r"{% set a = 'x\\' %}" + assignments)
        )
    with pytest.raises(TemplateError, match="more than"):
        render_with_spans(
            wrap_in_message_loop(r"{% set a = m.content ~ '\\' %}" + assignments)
        )


def test_renders_prefix_and_suffix_and_records_generation_spans():
    turn = "{% if m.role != 'system' %}{% generation %}é{% generation %}{{ m.content }}{% endgeneration %}"
    source = (
        "{{ bos }}"
        + wrap_in_message_loop(turn + "{% endgeneration %}{% endif %};")
        + "{% if prompt %}>{% endif %}"
    )
    assert render_with_spans(source, bos="<s>", prompt=True) == (
        "<s>;éHi;éHello;>",
        ["éHi", "éHello"],
    )


def test_constants_are_folded_and_dead_branches_removed():
    turn = "{{ a }}-{% if n > 1 %}{{ undefined }}{% else %}y{% endif %}{{ m.role }}"
    source = "{% set a = 'x' | upper ~ 1 + 2 %}" + wrap_in_message_loop(turn)
    role = Apply("item", (Name("m"), Const("role")))
    assert templates.fold_constants(templates.parse(source), {"n": Const(0)}) == [
        For("m", [Output(Const("X3-y")), Output(role)])
    ]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ m.content | eval }}"),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop(r"{{ '\ud800' }}"),
        pytest.param(
            wrap_in_message_loop("{{ " + "(" * 5000 + " }}"), id="deep nesting"
        ),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{{ '%9999999s' % 1 }}"),
        wrap_in_message_loop("{{ 'a'.upper }}"),
        wrap_in_message_loop("{% include 'secrets' %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ m"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m }}",
        "no loop",
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        templates.compile_template(source)


@given(st.text(st.sampled_from("<|\\n\n>a")))
def test_escaping_round_trips_and_leaves_no_control_sequences(text):
    assert (
        templates.unescape(templates.escape(text))
        == templates.unescape(templates.escape_line(text))
        == text
    )
    assert "<|" not in templates.escape(text) and "\n" not in templates.escape_line(
        text
    )
