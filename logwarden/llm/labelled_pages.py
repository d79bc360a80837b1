"""Labelled pages on which the main-text model is trained.

The fragments are made up for training. Each is a piece of HTML whose text is either main text
(True) or not. ``training_pages`` puts them together in the orders in which pages use them.
"""

from __future__ import annotations

from random import Random

_SHORT = ["Home", "News", "Contact us", "Read more", "About", "Top stories", "Sign in", "Next", "Five tips", "More"]
_LONG = [
    "The river rose overnight, and by morning the lower road was closed to all traffic.",
    "Nobody on the council had expected so many people to come, but the hall was full.",
    "She kept the letters in a drawer, and read them again whenever the winter felt too long.",
    "Prices fell in spring. They have since recovered, though not for every kind of grain.",
    "After the second test the engineers replaced the valve, which solved the problem.",
    "Les habitants ont attendu le train pendant deux heures, sans aucune explication.",
    "Der Turm wurde im Jahr darauf erneuert, doch die Glocke blieb stumm.",
    "El museo abre todos los días, salvo los lunes, y la entrada es gratuita.",
]

# Around a page's main text. {s} is a short text, {l} a long one, {c} a name that says nothing.
BEFORE = [
    ("<div class='{c}'><a href='/a'>{s}</a> <a href='/b'>{s}</a> <a href='/c'>{s}</a></div>", False),
    ("<div><ul class='{c}'><li><a href='/a'>{s}</a></li><li><a href='/b'>{s}</a></li></ul></div>", False),
    ("<ul><li><a href='/a'>{s}</a></li><li><a href='/b'>{s}</a></li><li><a href='/c'>{s}</a></li></ul>", False),
    ("<table class='{c}'><tr><td><a href='/a'>{s}</a></td><td><a href='/b'>{s}</a></td></tr></table>", False),
    ("<p><a href='/a'>{s}</a> | <a href='/b'>{s}</a> | <a href='/c'>{s}</a></p>", False),
    ("<div class='{c}'><span><a href='/'>{s}</a></span></div>", False),
    ("<nav><ul><li><a href='/a'>{s}</a></li><li><a href='/b'>{s}</a></li><li><a>{s}</a></li></ul></nav>", False),
    ("<div class='menu'><a href='/a'>{s}</a> <a href='/b'>{s}</a></div>", False),
    ("<header><div class='logo'>{s}</div><p>{l}</p></header>", False),
    ("<header id='header'><h1>{s}</h1><span>{l}</span></header>", False),
    ("<div class='ad'>{l}</div>", False),
    ("<div class='ads'><p>{l}</p></div>", False),
    ("<div class='advert sponsored'><p>{l}</p></div>", False),
    ("<div class='cookie notice'><p>{l}</p><button>{s}</button></div>", False),
    ("<div id='cookie-banner' role='dialog'>{l} <button>{s}</button></div>", False),
    ("<form action='/search'><label>{l}</label><select><option>{s}</option></select></form>", False),
    ("<div class='breadcrumb'><a>{s}</a> / <a>{s}</a></div>", False),
]
INSIDE = [
    ("<p>{l} {l}</p>", True),
    ("<p>{l} <a href='/x'>{s}</a> {l}</p>", True),
    ("<p><b>{l}</b></p>", True),
    ("<p>{s}</p>", True),
    ("<h2>{s}</h2>", True),
    ("<ul><li>{l}</li><li>{s}</li></ul>", True),
    ("<blockquote>{l}</blockquote>", True),
    ("<table><tr><td>{s}</td><td>{l}</td></tr></table>", True),
    ("<pre>{l}</pre>", True),
    ("<div>{l}</div>", True),
    ("<div class='{c}'>{l} {l}</div>", True),
    ("<div class='{c}'><span>{l}</span><br>{l}</div>", True),
    ("<div class='{c}'><a href='/x'>{s}</a> {l} {l}</div>", True),
    ("<div class='ad'>{l}</div>", False),
    ("<aside><p>{l}</p></aside>", False),
    ("<div class='advert'><a href='/x'>{l}</a></div>", False),
    ("<div class='share social'><a>{s}</a></div>", False),
    ("<form><p>{l}</p><button>{s}</button></form>", False),
    ("<div class='newsletter subscribe'><p>{l}</p></div>", False),
    ("<nav><a>{s}</a></nav>", False),
]
AFTER = [
    ("<p>&copy; {s}</p>", False),
    ("<div class='{c}'>{s} <a href='/x'>{s}</a></div>", False),
    ("<div class='{c}'>Copyright {s}. <a href='/x'>{s}</a> <a href='/y'>{s}</a></div>", False),
    ("<div class='{c}'>&copy; {s} <a href='/x'>{s}</a></div>", False),
    ("<hr><p><small>&copy; {s}. {l}</small></p>", False),
    ("<div class='{c}'><a href='/a'>{s}</a> <a href='/b'>{s}</a></div>", False),
    ("<ul class='{c}'><li><a href='/a'>{l}</a></li><li><a href='/b'>{l}</a></li></ul>", False),
    ("<aside><h3>{s}</h3><p>{l}</p></aside>", False),
    ("<div class='sidebar'><h3>{s}</h3><p>{l}</p></div>", False),
    ("<div id='sidebar' class='widget'><a>{l}</a></div>", False),
    ("<div class='related'><a>{l}</a></div>", False),
    ("<section class='comments'><h3>{s}</h3><p>{l}</p><p>{l}</p></section>", False),
    ("<section id='comments'><article class='comment'><p>{l}</p></article><article class='comment'><p>{s}</p></article></section>", False),
    ("<div class='comment reply'><p>{l}</p></div>", False),
    ("<div class='notice'>{l}</div>", False),
    ("<footer><p>{l}</p></footer>", False),
    ("<footer>&copy; {s} &middot; {l}</footer>", False),
    ("<div class='footer copyright'>{l}</div>", False),
]
MAIN = [
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='content' class='post'>", "</div>"),
]
# Pages that do not say where their main text is.
UNNAMED = [("", ""), ("<body>", ""), ("<div>", "</div>"), ("<div class='{c}'>", "</div>"), ("<section class='{c}'><div>", "</div></section>"), ("<table><tr><td>", "</td></tr></table>"), ("<center>", "</center>")]


def training_pages(count: int, seed: int = 1) -> list[list[tuple[str, bool]]]:
    """Pages as lists of (HTML, whether its text is main text)."""
    random = Random(seed)

    def filled(fragment: tuple[str, bool]) -> tuple[str, bool]:
        html, label = fragment
        while "{s}" in html or "{l}" in html:
            html = html.replace("{s}", random.choice(_SHORT), 1).replace("{l}", random.choice(_LONG), 1)
        while "{c}" in html:
            html = html.replace("{c}", "".join(random.choice("bcdfgklmnprstvz") + random.choice("aeiou") for _ in range(3)), 1)
        return html, label

    pages = []
    for _ in range(count):
        start, end = random.choice(MAIN if random.random() < 0.6 else UNNAMED)
        texts = [f for f in INSIDE if f[1]]
        inside = [random.choice(texts if random.random() < 0.8 else INSIDE) for _ in range(random.randint(2, 8))]
        title = [("<h1>{s}</h1>", True)] if random.random() < 0.8 else []
        parts = [*random.sample(BEFORE, random.randint(1, 4)), (start, False), *title, *inside, (end, False), *random.sample(AFTER, random.randint(1, 4))]
        pages.append([filled(p) for p in parts])
    return pages
