"""Load plans: the jobs that modify a warehouse.

Steps write to a draft, so any combination of them can be committed as one atomic release::

    with Warehouse(spark, target).update() as draft:
        load_rate_workbooks(draft, workbooks)
        restate_facts(draft)
"""
