"""DataFrame-to-DataFrame operators: generic ordered-series primitives
(:mod:`ordered`, :mod:`asof`, :mod:`quantiles`, :mod:`joins`) and the domain
steps built on them (calibration, deployment state, positions, site visits,
summaries)."""
