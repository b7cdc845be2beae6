"""Operators: ``DataFrame -> DataFrame`` steps of the analytics stages.

* ``prepare``    - timestamps, trailing window, paid purchases, prices, unfolding legs
* ``pseudonyms`` - terminal, carrier and customer dictionaries and their application
* ``customers``  - recency / frequency / monetary, ticket statistics, gaps, diversity, repurchase rules
* ``history``    - point-in-time history features, targets, labelled rows, top routes, snapshots
* ``ranking``    - distributed row numbering and exact quantiles
* ``segments``   - interquartile fences, robust scaling, k-means segments, finiteness checks
* ``profiles``   - per-segment medians, names, sizes and chart tables
* ``training``   - stratified split, category codes, scaling statistics
* ``models``     - next-route classifier and days-to-next regressor
* ``metrics``    - classification report, accuracy, RMSE, majority baseline
* ``sampling``   - exact-size seeded samples
"""
