SELECT * FROM exposure_checkout
