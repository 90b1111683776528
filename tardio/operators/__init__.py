"""DataFrame operators: lines, contacts, dispatch, reports, history, receipts."""
