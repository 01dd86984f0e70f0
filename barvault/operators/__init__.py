"""DataFrame-to-DataFrame operators, grouped by domain.

``bars`` ingest, ``migration`` and ``reconcile`` move and check the legacy
store, ``prices`` keeps canonical prices, ``monitoring`` watches the feed,
``events`` merges corporate-event reports, ``analyses`` reads model outputs
and alerts, ``portfolio`` keeps positions and watchlists, ``contracts``
audits tables against their rules and ``screener`` ranks dividend stocks.
"""
