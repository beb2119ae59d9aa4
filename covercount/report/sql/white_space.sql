[\s\x0B\x{85}\p{Z}]+
