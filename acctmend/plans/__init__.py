"""Jobs: each reads a billing-table folder and returns (or writes) one result.

Every job function has the signature ``job(spark, root, **params)``; with no
params it runs with the defaults of ``acctmend.plans.defaults``.  Jobs that
change tables keep their state in a fresh folder under the cluster's
checkpoint folder unless a ``state`` folder is given.
"""
