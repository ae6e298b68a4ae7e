"""Analytics on the loaded tables: churn, campaigns, segments and member histories."""
