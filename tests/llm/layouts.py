"""Random HTML pages whose boilerplate has no identifying tags or class names. All text is synthetic."""

import random

from tests.llm.samples import prose


def random_page(seed: int) -> tuple[str, str]:
    """Return a random page's HTML and its expected article text."""
    rng = random.Random(seed)

    def random_words(min_count: int, max_count: int) -> str:
        return prose(rng.getrandbits(32), rng.randint(min_count, max_count))

    def wrap_in_div(*content: str) -> str:
        return f"<div class=c{rng.randrange(999)}>{''.join(content)}</div>"

    def random_links() -> str:
        return "".join(
            f"<li><a href=/>{random_words(1, 4)}</a></li>"
            for _ in range(rng.randint(4, 9))
        )

    def maybe_include(markup: str) -> str:
        return markup if rng.random() < 0.6 else ""

    title = random_words(3, 8)
    paragraphs = [random_words(2, 70) for _ in range(rng.choice([1, 2, 3, 5, 8, 20]))]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    article = wrap_in_div(f"<h1>{title}</h1>", rng.choice([body, wrap_in_div(body)]))

    comment_template = rng.choice(
        [
            "<div class=r><a href=/u>{}</a><p>{}</p></div>",
            "<div class=r><div><b>{}</b></div><div>{}</div><a href=/r>reply</a></div>",
            "<li><span>{}</span><p>{}</p></li>",
        ]
    )
    comments = wrap_in_div(
        *(
            comment_template.format(random_words(1, 2), random_words(5, 50))
            for _ in range(rng.randint(2, 8))
        )
    )
    sidebar = wrap_in_div(
        f"<h3>{random_words(1, 3)}</h3><ul>{random_links()}</ul>",
        maybe_include(f"<p>{random_words(10, 30)}</p>"),
    )
    layout_template = rng.choice(
        ["{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>"]
    )
    page_parts = [
        f"<title>{title} | {random_words(1, 2)}</title>",
        wrap_in_div(f"<ul>{random_links()}</ul>"),
        maybe_include(wrap_in_div(f"<p>{random_words(15, 40)} <a href=/ok>ok</a></p>")),
        layout_template.format(article + maybe_include(comments), sidebar),
        wrap_in_div(f"<p>{random_words(5, 25)}</p><ul>{random_links()}</ul>"),
    ]
    return "".join(page_parts), " ".join([title, *paragraphs])
