"""DataFrame operators.

* ``cleaning``, ``dedup`` - clean and deduplicate the three exports
* ``activity`` - the scored activity table, post totals, reactions with authors
* ``summaries`` - score summaries, rankings, breakdowns and post-level reports
* ``quality`` - inspection and data-quality audits
* ``timeline`` - sessions, bursts, hourly and daily views, trends over weeks and months
* ``audience`` - reactors, fans, self engagement, mutual pairs, retention, churn, growth
* ``sketches`` - approximate distinct counts, quantiles, heavy hitters, samples
* ``graph`` - PageRank and connected components
* ``learning`` - category from title, post score, creator segments
* ``ingest``, ``profiles``, ``incremental`` - dropped files, profile snapshots, kept-current reports
"""
