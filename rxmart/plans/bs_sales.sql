SELECT * FROM rx_sales
