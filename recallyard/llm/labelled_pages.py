"""Synthetic HTML pages labelled with their main text, for users without their own training data.

The pages cover three common layouts: semantic elements, containers with descriptive class names
and generic containers. Only text lengths and links matter, so words are sequential placeholders.
"""

import random
from itertools import count

_LAYOUTS = ("semantic", "named", "bare")


def generate_example_pages(
    num_pages: int = 300, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic `(html, main_text)` pairs."""
    rng = random.Random(seed)
    return [
        _PageBuilder(rng, _LAYOUTS[i % len(_LAYOUTS)]).render()
        for i in range(num_pages)
    ]


class _PageBuilder:
    def __init__(self, rng: random.Random, layout: str):
        self._dice, self._layout = rng, layout
        self._clutter = rng.choice([0, 0.3, 0.6, 0.9])
        self._serials = count()
        self._main: list[str] = []

    def render(self) -> tuple[str, str]:
        top_parts = self._some(
            self._stray, self._masthead, self._menu, self._notice, self._advert
        )
        bottom_parts = self._some(
            self._advert, self._sidebar, self._comments, self._form, self._stray
        )
        main_html = "".join([*self._some(self._stray), self._article(), *bottom_parts])
        if self._layout == "semantic" and self._dice.random() < 0.5:
            main_html = f"<main>{main_html}</main>"
        html = "".join([*top_parts, main_html, *self._some(self._footer)])
        return f"<html><body>{html}</body></html>", "\n".join(self._main)

    def _some(self, *renderers) -> list[str]:
        return [
            renderer() for renderer in renderers if self._dice.random() < self._clutter
        ]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._serials)}"
            for _ in range(self._dice.randint(min_words, max_words))
        )

    def _link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _box(self, tag: str, css_class: str, inner_html: str) -> str:
        tag = tag if self._layout == "semantic" else "div"
        use_class = tag == "div" and self._layout != "bare"
        return (
            f'<{tag} class="{css_class if use_class else "box"}">{inner_html}</{tag}>'
        )

    def _content(
        self, tag: str, min_words: int, max_words: int, link_words: int = 0
    ) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(link_words, link_words)
        self._main.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _article(self) -> str:
        parts = self._some(self._sharing, lambda: self._content("h1", 1, 12))
        block_specs = [
            ("p", 25, 140),
            ("p", 20, 90, 3),
            ("p", 8, 25),
            ("p", 1, 7),
            ("h2", 1, 8),
        ]
        block_specs += [
            ("li", 1, 12),
            ("blockquote", 5, 40),
            ("td", 1, 4),
            ("p", 1, 6, 4),
        ]
        weights = [8, 3, 3, 2, 2, 2, 1, 1, 1]
        num_blocks = self._dice.choice([1, 2, 4, 8, 16])
        if self._layout == "bare":
            # Without markup hints, an article is only detectable if it outweighs the boilerplate.
            num_blocks += round(10 * self._clutter)
        else:
            block_specs = [*block_specs, ("div", 1, 60)]
            weights = [*weights, 2]
        num_sections = self._dice.choice([0, 0, 0, 2 if self._layout == "bare" else 4])
        for _ in range(max(num_sections, 1)):
            body = ""
            for spec in self._dice.choices(block_specs, weights, k=num_blocks):
                body += self._content(*spec)
                body += self._interruption() if self._dice.random() < 0.1 else ""
            parts.append(f"<div>{body}</div>" if num_sections else body)
        parts += self._some(self._sharing, self._comments)
        return self._box("article", "post", "".join(parts))

    def _interruption(self) -> str:
        choices = [self._advert(), f"<p>{self._link(2, 9)}</p>"]
        if self._layout != "bare":
            choices.append(f'<p class="promo">{self._words(1, 60)}</p>')
        return self._dice.choice(choices)

    def _masthead(self) -> str:
        return self._box(
            "header", "header", f"<div>{self._link()}</div>{self._words(0, 7)}"
        )

    def _menu(self) -> str:
        items = "".join(
            f"<li>{self._link()}</li>" for _ in range(self._dice.randint(2, 7))
        )
        return self._box("nav", "menu", f"<ul>{items}</ul>")

    def _notice(self) -> str:
        return self._box(
            "div", "cookie-notice", f"{self._words(8, 30)} {self._link(2, 4)}"
        )

    def _advert(self) -> str:
        return self._box(
            "div", "ad", self._dice.choice([self._words(1, 14), self._link(3, 10)])
        )

    def _sharing(self) -> str:
        return f"<div>{self._link(1, 1)} {self._link(1, 1)} {self._link(1, 2)}</div>"

    def _stray(self) -> str:
        tag = self._dice.choice(["div", "p", "h3"])
        return f"<div><{tag}>{self._words(1, 60)}</{tag}></div>"

    def _sidebar(self) -> str:
        items = "".join(
            f"<li>{self._link(3, 10)}</li>" for _ in range(self._dice.randint(2, 5))
        )
        about = f"<p>{self._words(0, 50)}</p>"
        return self._box(
            "aside", "sidebar", f"<h3>{self._words(1, 3)}</h3><ul>{items}</ul>{about}"
        )

    def _comments(self) -> str:
        posts = (
            f"<div>{self._link()}<p>{self._words(3, 70)}</p>{self._link(0, 1)}</div>"
            for _ in range(self._dice.randint(1, 4))
        )
        heading = f"<h3>{self._words(0, 3)}</h3>"
        return self._box("div", "comments", heading + "".join(posts))

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 20)}</p><label>{self._words(1, 3)}</label></form>"

    def _footer(self) -> str:
        links = f"<div>{self._link()} {self._link()}</div>"
        return self._box("footer", "footer", f"{links}<div>{self._words(2, 16)}</div>")
