"""Synthetic pages modelled on common site generators. Each article block is delimited by « and »."""

import re

_PAGES = {
    "manual": """<title>Searching a route table - Depot manual</title>
        <div class="related" role="navigation"><ul><li><a href=i>index</a><li><a href=n>next</a></ul></div>
        <div class="document"><div class="body" role="main">
        <div class="section" id="searching-a-route-table"><h1>«Searching a route table»</h1>
        <p>«A route table lists every lane in the order of its code, so a lookup need not read all of it.»</p>
        <div class="section" id="binary-search"><h2>«Binary search»</h2>
        <p>«Open the table in the middle and keep the half that can hold the code. Repeat until one row is left.»</p>
        <pre>«find_lane(table, code)»</pre></div>
        <div class="section" id="search"><h2>«Search»</h2>
        <p>«The search command does the same from the terminal, and prints the lane with its last known rate.»</p>
        </div></div></div>
        <div class="sphinxsidebar" role="navigation"><h3>Contents</h3><ul><li><a href=a>Binary search</a></ul></div>
        </div><div class="footer">© The depot. Made with a manual generator.</div>""",
    "encyclopedia": """<title>Road salt - Free Lexicon</title>
        <div id="site-navigation"><ul><li><a href=m>Main page</a><li><a href=r>Random article</a></ul></div>
        <div id="content"><h1>«Road salt»</h1><div id="bodyContent">
        <p>«Road salt is spread on highways in winter to keep water from freezing on the <a href=s>surface</a>.»</p>
        <h2><span id="Side_effects">«Side effects»</span></h2>
        <p>«It corrodes the frames of trailers, and harms the trees that stand within a few metres of the verge.»</p>
        <h2><span id="In_popular_culture">«In popular culture»</span></h2>
        <p>«Several towns let their children name the spreading trucks, and publish a map of where each one is.»</p>
        <h2><span id="Legal_status">«Legal status»</span></h2>
        <p>«Private use on pavements is forbidden in some countries, where grit has to be used in its place.»</p>
        </div></div><div id="footer"><p>This page was last edited on a Tuesday.</p></div>""",
    "paper": """<title>Pooling loads at scale</title><header><a href=/>Journal of Haulage</a></header>
        <main><article><h1>«Pooling loads at scale»</h1>
        <section id="abstract"><h2>«Abstract»</h2>
        <p>«We show that sharing a truck among three orders lowers the cost of each by about a fifth.»</p></section>
        <section id="related-work"><h2>«2. Related work»</h2>
        <p>«Earlier studies looked at pairs of orders only, and assumed that all were known a week ahead.»</p></section>
        <section id="discussion-of-results"><h2>«3. Discussion of results»</h2>
        <p>«The saving is largest on long lanes, where the detour to a second dock hardly matters.»</p>
        <figure id="fig-market-share"><img src=f><figcaption>«Share of pooled loads by month.»</figcaption></figure>
        </section></article></main><footer><p>Published every quarter.</p></footer>""",
    "blog": """<title>Why I sold my truck | Miles and miles</title>
        <div id="cookie-box"><p>This site stores small files on your device.</p><a href=#>Fine</a></div>
        <div id="main-menu"><a href=/>Home</a> <a href=/about>About</a></div>
        <article class="post"><h1>«Why I sold my truck»</h1><div class="entry-content">
        <p>«After eleven years on the road, the repairs <span class="ad">Cheap tyres here! </span>cost too much.»</p>
        <h2 id="the-bottom-line">«The bottom line»</h2>
        <p>«I now drive for a fleet, sleep at home on most nights, and earn a little more than I did before.»</p>
        </div><div id="related-posts"><h3>Related posts</h3>
        <ul><li><a href=1>My first winter run</a><li><a href=2>What a tarp costs</a></ul></div></article>
        <section id="comments"><h2>Comments</h2>
        <div><b>bo</b><p>I did the very same last spring and have not looked back for a single day.</p></div>
        <div><b>al</b><p>You will miss being your own boss before the year is out, believe me.</p></div></section>
        <div id="page-footer"><p>Written in a lay-by somewhere.</p></div>""",
    "news": """<title>Ferry strike ends - Coast Courier</title>
        <div id="top-banner"><a href=s>Three months for the price of one</a></div><nav><a href=/>Front page</a></nav>
        <main><article><header><h1>«Ferry strike ends»</h1><div class="byline"><a href=r>By the desk</a></div></header>
        <p>«Crews returned to work on Friday night, after the line agreed to keep a second engineer on board.»</p>
        <div id="ad-slot-2"><a href=x>Insure your cargo in two minutes</a></div>
        <p>«About four hundred trucks were still waiting at the port, some of them since the start of the week.»</p>
        <blockquote><p>«We expect the queue to be gone by Sunday.»</p></blockquote>
        <div id="share-tools"><a href=m>Mail</a> <a href=p>Print</a></div></article>
        <div id="right-sidebar"><h3>Most read</h3><ol><li><a href=1>Toll rises again</a><li><a href=2>Fog</a></ol></div>
        </main><footer>© Coast Courier</footer>""",
}

HAND_LABELLED_PAGES = {
    name: re.sub("[«»]", "<!---->", source) for name, source in _PAGES.items()
}


def extract_article_lines(source: str) -> list[str]:
    return [
        re.sub('<span class="ad">.*?</span>|<.*?>', "", block)
        for block in source.split("<!---->")[1::2]
    ]
