SELECT * FROM market_definition
