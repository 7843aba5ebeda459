"""Synthetic templates and boilerplate for `site_pages.page`, with mostly non-semantic class names.

The class names are auto-generated, purely presentational, or in a language new to the extractor.
"""

PAGE_TEMPLATES = {
    "generated": '<div id="__app">{top}<div class="css-1k2j"><article class="css-9x8y">{first}'
    "{inside}{rest}</article>{after}</div>{side}{end}</div>",
    "utility": '{top}<div class="flex mx-auto"><main class="w-full px-4"><div class="max-w-lg">'
    '{first}{inside}{rest}</div>{after}</main><div class="w-64">{side}</div></div>{end}',
    "dutch": '{top}<div id="inhoud"><div class="bericht">{first}{inside}{rest}</div>{after}</div>'
    "{side}{end}",
    "microdata": '{top}{side}<div itemscope><div itemprop="articleBody">{first}{inside}{rest}</div>'
    "{after}</div>{end}",
    "roles": '{top}<div role="main"><div role="article"><div class="a1">{first}</div>{inside}'
    '<div class="a1">{rest}</div></div>{after}</div>{side}{end}',
    "flat": "{top}{side}<article>{first}{inside}{rest}</article>{after}{end}",
}

BOILERPLATE = {
    "top": (
        '<div class="kop"><a href="/">{few}</a><ul>{items}</ul></div>',
        '<div class="fixed z-50"><p>{many}</p><button>{few}</button><button>{few}</button></div>',
        '<header class="css-77a"><h1>{few}</h1><p>{some}</p></header>',
        '<div class="melding">{some} <a href="/x">{few}</a></div><div>{links}</div>',
        '<search><label>{few}</label><input type="search"></search>',
    ),
    "inside": (
        '<div class="css-3b3b" data-ad-slot="7">{some}</div>',
        '<div class="my-4"><p>{some}</p><input type="email"><button>{few}</button></div>',
        '<div data-testid="newsletter-promo"><h3>{few}</h3><p>{some}</p></div>',
        '<div class="lees-ook"><h4>{few}</h4><ul>{items}</ul></div>',
        '<div><a href="/buy" rel="sponsored">{some}</a></div>',
        '<aside class="css-5c5c">{many}</aside>',
    ),
    "after": (
        '<div class="reacties"><h3>{few}</h3><div class="r"><b>{few}</b><p>{many}</p></div>'
        '<div class="r"><b>{few}</b><p>{many}</p></div></div>',
        '<section class="mt-8"><h2>{few}</h2><ul><li><a href="/u">{few}</a><p>{many}</p>'
        '<button>{few}</button><li><a href="/u">{few}</a><p>{some}</p><button>{few}</button></ul>'
        "</section>",
        '<div class="css-0f0f"><img src="a.png"><h4>{few}</h4><p>{many}</p></div>',
        '<div data-component="comments"><p>{many}</p><p>{many}</p></div>',
        "<user-comments><p>{many}</p><p>{some}</p></user-comments>",
    ),
    "side": (
        '<div class="zijbalk"><h3>{few}</h3><p>{many}</p><ul>{items}</ul></div>',
        '<div class="css-8d8d"><p>{many}</p></div>',
        "<app-sidebar><h3>{few}</h3><p>{many}</p></app-sidebar>",
    ),
    "end": (
        '<div class="voet"><p>{many}</p>{links}</div>',
        '<div class="text-sm py-2">&copy; {some}</div>',
        "<cookie-consent><p>{many}</p></cookie-consent>",
    ),
}
