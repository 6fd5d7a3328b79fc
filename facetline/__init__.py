"""facetline: retail analytics jobs on Spark.

Raw storefront, ERP, CRM, chat, ads, accounting and help-desk tables go in;
cleaned, reconciled and checked marts come out. Every job is a composition of
DataFrame operators, so Catalyst plans the whole pipeline at once.
"""

__version__ = "0.1.0"
