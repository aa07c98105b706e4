select * exclude (layer) from {{load_steps}} where layer = 'ledger'
