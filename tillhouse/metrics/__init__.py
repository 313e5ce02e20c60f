"""Dashboard metrics: revenue, cohorts, customer value and fulfilment.

Unless documented as requiring raw orders, functions expect staged orders, either from the warehouse or
from :func:`tillhouse.plans.staging.parse_orders`. Customers and payments may be raw or staged.
"""
