SELECT * FROM sl_market_definition
