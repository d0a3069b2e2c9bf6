"""A small labelled dataset of synthetic pages, for training until a crawl has its own labels.

Pages are generated by filling common layouts with main content and boilerplate of varying lengths.
The classifier does not use a block's vocabulary, so numbers serve as placeholder words.
"""

import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Only `title`, `body`, `lead`, `bare` and `table` are main text. Later layouts have progressively
# fewer hints in their markup.
_LAYOUTS = (
    "<header><h2>{label}</h2><p>{line}</p><nav>{links}</nav></header><main><article>{title}{body}"
    "</article></main><aside><h3>{label}</h3><p>{prose}</p>{links}</aside><footer>{line}</footer>",
    "<nav>{links}</nav><div class=advert>{line}</div><article>{title}{body}</article>"
    "<section id=comments><h2>{label}</h2>{remarks}</section><footer><p>{prose}</p></footer>",
    "<div class=cookie-notice><p>{prose}</p></div>{links}<article><header>{title}</header>{body}"
    "<div class=promo><p>{prose}</p></div>{body}{links}<footer>{line}</footer></article>"
    "<div>{remarks}</div><div>{line}</div>",
    "<div><h1>{label}</h1>{bar}</div><div><p>{prose}</p></div><article>{title}{body}</article>"
    "<div><h3>{label}</h3><p>{prose}</p>{teasers}</div><p>{line}</p>",
    "<div id=header>{label}{bar}</div><div id=content><div class=post>{title}{body}{bar}</div>"
    "<div class=comments>{remarks}<form><p>{line}</p></form></div></div>"
    "<div id=sidebar><p>{prose}</p>{links}</div><div>{line}</div>",
    "{bar}<main>{bar}{title}<section>{body}</section><aside><p>{prose}</p></aside>"
    "<section>{body}</section>{teasers}</main><div><p>{prose}</p>{bar}</div>",
    "{links}<article>{body}{teasers}{body}<p class=sponsored>{line}</p>{bar}{body}</article>"
    "<div><p>{prose}</p><p>{prose}</p></div>",
    "<div>{prose}</div>{bar}<div class=story>{title}<p class=byline>{label}</p>{lead}</div>"
    "<section><h2>{label}</h2><p>{prose}</p><p>{prose}</p><p>{line}</p></section>{remarks}",
    "<div class=menu>{links}</div><div>{title}{body}</div><div class=sidebar><p>{prose}</p></div>"
    "<div class=replies>{remarks}</div><div class=footer>{line}</div>",
    "<nav>{bar}</nav><div class=banner>{line}</div>{title}{body}<footer>{line}</footer>",
    "<div>{label}</div><div>{links}</div><div>{title}{lead}{body}</div>"
    "<div><h3>{label}</h3>{teasers}</div><div><p>{line}</p>{bar}</div>",
    "{links}<div id=content><div>{title}{lead}{body}</div><h2>{label}</h2>{remarks}</div>{bar}",
    "<main><section>{title}{lead}</section><section>{body}</section>{remarks}{remarks}</main>",
    "<div>{line}</div>{bar}<div>{title}{lead}{body}</div><div><h3>{label}</h3>{remarks}{remarks}"
    "</div><div>{line}</div>",
    "{links}<div><div>{title}{lead}</div><div><p>{prose}</p><p>{prose}</p><p>{line}</p>"
    "<p>{prose} {prose}</p><ul><li>{label}</li></ul></div></div>",
    "{bar}<div>{title}<div>{lead}{body}</div><h4>{label}</h4>{remarks}</div>{links}",
    "{links}<div>{title}</div><div>{lead}{body}</div><div><h3>{label}</h3><p>{prose}</p>{links}"
    "</div><div><p>{line}</p></div>",
    "{links}<div><p>{line}</p></div>{title}{lead}{body}<div><p>{prose}</p>{bar}</div>",
    "{bar}<div>{line}</div>{title}{lead}{body}{links}<div>{line}</div>",
    "<table><tr><td>{label}{links}<p>{line}</p></td><td>{title}{lead}{body}</td></tr>"
    "<tr><td>{line}</td></tr></table>",
    "{bar}<div>{label}</div><div>{title}{bare}</div>{links}<div>{line}</div>",
    "{links}{lead}{body}{bar}{lead}{body}{links}",
    "{bar}<article>{body}</article>",
    "<article>{title}{body}{table}</article>",
    "{links}{lead}",
    "{title}{body}",
    "<header>{label}</header><nav>{links}</nav>{teasers}<footer><p>{line}</p></footer>",
)


class _PageBuilder:
    """Renders each layout placeholder with the method of that name and records the main text."""

    def __init__(self, layout: str, seed: int):
        self._random = random.Random(seed)
        self._numbers = itertools.count(1_000)
        self._is_marked = re.search("<article|<main|content", layout) is not None
        self.main_blocks: list[str] = []
        self.html = re.sub(
            r"\{(\w+)\}", lambda match: getattr(self, match[1])(), layout
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(map(str, itertools.islice(self._numbers, count)))

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=elsewhere>{self._words(min_words, max_words)}</a>"

    def _main(self, tag: str, content: str) -> str:
        self.main_blocks.append(re.sub("<[^>]*>", "", content))
        return f"<{tag}>{content}</{tag}>"

    def label(self) -> str:
        return self._words(1, 3)

    def line(self) -> str:
        return self._words(3, 16)

    def prose(self) -> str:
        return self._words(12, 70)

    def links(self) -> str:
        return f"<ul>{''.join(f'<li>{self._link(1, 3)}</li>' for _ in self._several(2, 7))}</ul>"

    def bar(self) -> str:
        return f"<div>{' | '.join(self._link(1, 2) for _ in self._several(2, 8))}</div>"

    def teasers(self) -> str:
        return f"<div>{''.join(f'<p>{self._link(4, 14)}</p>' for _ in self._several(2, 5))}</div>"

    def remarks(self) -> str:
        template = "<div><b>{}</b><p>{}</p></div>"
        return "".join(
            template.format(self.label(), self._words(2, 60))
            for _ in self._several(1, 5)
        )

    def title(self) -> str:
        is_link = self._is_marked and self._random.random() < 0.3
        return self._main("h1", self._link(1, 14) if is_link else self._words(1, 14))

    def lead(self) -> str:
        return self._main("p", self._words(40, 120))

    def bare(self) -> str:
        return "".join(
            self._main("div", self._words(20, 120)) for _ in self._several(1, 5)
        )

    def table(self) -> str:
        cells = "".join(
            self._main("td", self._words(1, 6)) for _ in self._several(2, 4)
        )
        return f"<table><tr>{cells}</tr></table>"

    def body(self) -> str:
        # Some editors wrap each paragraph in its own div.
        wrapper = (
            "<div>{}</div>" if self._is_marked and self._random.random() < 0.3 else "{}"
        )
        return "".join(wrapper.format(self._passage()) for _ in self._several(1, 8))

    def _passage(self) -> str:
        kind = self._random.choice(
            ["long", "long", "short", "linked", "heading", "list", "other"]
        )
        if kind == "short":
            return self._main("p", self._words(1, 10))
        if kind == "linked":
            return self._main(
                "p", f"{self._words(2, 20)} {self._link(1, 6)} {self._words(1, 9)}"
            )
        if kind == "heading":
            return self._main("h2", self._words(1, 8))
        if kind == "list":
            items = (self._main("li", self._words(1, 15)) for _ in self._several(2, 4))
            return f"<ul>{''.join(items)}</ul>"
        if kind == "other" and self._is_marked:
            return self.table() + self._main("div", self._words(1, 60))
        return self._main("p", self._words(10, 150))


def generate_training_pages(
    spark: SparkSession, pages_per_layout: int = 24
) -> DataFrame:
    """Generate a deterministic DataFrame of (html, main_text) training examples."""
    layouts = (layout for layout in _LAYOUTS for _ in range(pages_per_layout))
    pages = [_PageBuilder(layout, seed) for seed, layout in enumerate(layouts)]
    columns = {
        "html": [page.html for page in pages],
        "main_text": ["\n".join(page.main_blocks) for page in pages],
    }
    return spark.createDataFrame(pa.table(columns))
