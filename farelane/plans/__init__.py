"""Plans: table-level jobs and the four analytics stages.

* ``purchases`` - jobs over the raw purchase export
* ``legs``      - jobs over a legs table (repurchase rules, history features, models)
* ``customers`` - jobs over a segmented customer table (fences, segments, profiles)
* ``stages``    - the four stages writing their outputs, and the resumable full run
"""
