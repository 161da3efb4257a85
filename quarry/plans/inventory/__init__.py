"""Stock application: KPIs over the ledger, listings, movement history, constraint checks, price
statistics, and batch versions of the application's write actions (new products, reorders, receipts)."""
