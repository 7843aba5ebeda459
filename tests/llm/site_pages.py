"""Synthetic HTML pages modelled on common site types, sharing no code with the composed pages.

Each page wraps an article in a template whose slots are randomly filled with boilerplate.
"""

import random

from tests.llm.support import generate_text

FRAMES = {
    "news": "{top}<main><article>{first}{inside}{rest}</article>{after}</main>{side}{end}",
    "magazine": "{top}<article><section>{first}</section>{inside}<section>{rest}</section>{after}"
    "</article>{side}{end}",
    "blog": '<div id="wrapper">{top}<div id="primary"><div class="hentry type-post">{first}{inside}'
    '{rest}</div>{after}</div><div id="secondary">{side}</div>{end}</div>',
    "grid": '{top}<div class="container"><div class="row"><div class="col-md-8" role="main">{first}'
    '{inside}{rest}</div><div class="col-md-4">{side}</div></div>{after}</div>{end}',
    "manual": '{top}{side}<main id="docs"><div class="markdown-body">{first}{inside}{rest}</div>'
    "</main>{after}{end}",
    "split": '{top}<div id="content"><div class="story-text">{first}</div>{inside}'
    '<div class="story-text">{rest}</div></div>{after}{side}{end}',
    "table": '{top}<table><tr><td width="20%">{side}</td><td class="content">{first}{inside}{rest}'
    "</td></tr></table>{after}{end}",
}

BOILERPLATE = {
    "top": (
        '<header><a href="/">{few}</a><nav>{links}</nav></header>',
        '<div role="banner"><span>{few}</span><p>{some}</p></div>'
        '<div role="navigation">{links}</div>',
        '<div role="alertdialog"><p>{many}</p><a href="#">{few}</a></div>'
        '<ul class="tabs">{items}</ul>',
        '<a class="skip-link" href="#main">{few}</a><div id="top">{links}</div>',
        '<div class="privacy-bar">{many} <button>{few}</button></div>',
    ),
    "inside": (
        '<div class="advert">{some}</div>',
        '<ins class="adsbygoogle">{some}</ins>',
        "<aside><h4>{few}</h4><ul>{items}</ul></aside>",
        '<form action="/join"><label>{some}</label><input type="email"></form>',
        '<div class="paywall-prompt"><p>{some}</p><a href="/pay">{few}</a></div>',
        '<p class="notice">{some}</p>',
    ),
    "after": (
        '<section id="comments"><h2>{few}</h2><p>{many}</p><p>{many}</p></section>',
        '<ol class="commentlist"><li><cite>{few}</cite><p>{many}</p><li><p>{many}</p></ol>',
        '<div class="thread"><div class="user-post"><b>{few}</b><p>{many}</p></div></div>',
        '<div id="respond"><h3>{few}</h3><p>{some}</p><form><textarea></textarea></form></div>',
        '<div class="reader-comments"><blockquote>{many}</blockquote></div>',
        '<div class="pager">{links}</div>',
    ),
    "side": (
        "<aside><h3>{few}</h3><p>{many}</p></aside>",
        '<div role="complementary"><p>{many}</p><ul>{items}</ul></div>',
        '<div class="sidenav"><h3>{few}</h3><ul>{items}</ul></div>',
        '<div id="right-column"><div class="widget"><p>{many}</p></div></div>',
    ),
    "end": (
        "<footer><p>{some}</p>{links}</footer>",
        '<div id="bottom"><small>&copy; {some}</small></div>',
        '<div class="disclaimer"><p>{many}</p></div>',
        "<hr><address>{some}</address>",
    ),
}


def page(
    template_name: str, seed: int, templates=FRAMES, boilerplate=BOILERPLATE
) -> tuple[str, str]:
    """Generate a page from the named template and return its HTML and main text."""
    rng = random.Random(f"{template_name} {seed}")

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def render_boilerplate(snippets: tuple[str, ...]) -> str:
        links = [
            f'<a href="/{i}">{random_text(1, 3)}</a>' for i in range(rng.randint(2, 7))
        ]
        fillers = {
            "few": random_text(1, 3),
            "some": random_text(6, 20),
            "many": random_text(25, 90),
        }
        items = "".join(f"<li>{link}</li>" for link in links)
        rendered = rng.choice(snippets).format(
            links=" ".join(links), items=items, **fillers
        )
        return rendered if rng.random() < 0.7 else ""

    title = random_text(2, 10)
    paragraphs = [random_text(5, 90) for _ in range(rng.choice((1, 2, 4, 12)))]
    blocks = [f"<h1>{title}</h1>", *(f"<p>{paragraph}</p>" for paragraph in paragraphs)]
    split_idx = rng.randint(2, len(blocks))
    slots = {
        slot: render_boilerplate(snippets) for slot, snippets in boilerplate.items()
    }
    body = templates[template_name].format(
        first="".join(blocks[:split_idx]), rest="".join(blocks[split_idx:]), **slots
    )
    return f"<!DOCTYPE html><html><body>{body}</body></html>", " ".join(
        [title, *paragraphs]
    )
