SELECT * FROM $credit_ledger WHERE player_name = 'Orvik Teldrane'
