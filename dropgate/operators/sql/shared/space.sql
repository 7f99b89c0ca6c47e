[\t-\r\x{85}\p{Z}]
