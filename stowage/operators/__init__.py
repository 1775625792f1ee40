"""DataFrame operators.

* ``keys``: surplus primary-key rows, orphan rows and orphans per reference.
* ``profile``: exact table counts and text widths.
* ``catalog``: portable names, types, descriptor fields, keys and resources,
  load order and cycles of a source schema's catalog.
* ``graph``: dependency levels, cycles, tree depth and component maxima over
  edge DataFrames of any size.
* ``validate``: structure, type, required, length, domain, unique and
  foreign-key checks of exported lines.
* ``membership``: attributes, yearly activity, streaks, duplicates, tiers.
* ``fixity`` and ``files``: manifests, fixity status, tar capture and unpack.
* ``rows``: gap-free row numbering without a global window.
* ``conform``: tables made portable for copying.
* ``skew``: joins that stay balanced when one key holds many rows.
"""
