"""Reports on the star schema.

Most take *sales*: facts joined to their dimensions, from :mod:`starmill.star.views`. All aggregate before
ranking or computing running totals, so window functions run over days, months or team members, never fact rows.
"""
