"""The retail layers: bronze typing, silver cleaning, the store-day summary,
marts and the reports and audits built on them."""
